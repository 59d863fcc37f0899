WITH classified AS (
    SELECT
        *,
        if(customer_id IN (SELECT customer_id FROM dim_customer), channel, NULL) AS own_class
    FROM active_customers
),

cells AS (
    SELECT
        year_code,
        period,
        unnest(['Online', 'Offline', 'Omni', 'Unclassified', 'All']) AS channel
    FROM periods
),

breakdown AS (
    SELECT
        cells.*,
        count(customer_id) AS active,
        coalesce(sum(revenue), 0) AS revenue,
        coalesce(sum(online_revenue), 0) AS online_revenue
    FROM cells
    LEFT JOIN classified
        ON classified.year_code = cells.year_code
        AND classified.period = cells.period
        AND cells.channel IN ('All', coalesce(own_class, 'Unclassified'))
    GROUP BY ALL
)

SELECT part.*, part.revenue::DOUBLE / nullif(whole.revenue, 0) AS revenue_share
FROM breakdown part JOIN breakdown whole USING (year_code, period)
WHERE whole.channel = 'All'
