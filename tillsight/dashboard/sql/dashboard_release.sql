WITH members AS (
    SELECT customer_id, year_code, period, 'Known' AS cohort FROM known_customers
    UNION ALL SELECT customer_id, year_code, period, 'Lost' FROM lost
    UNION ALL SELECT customer_id, year_code, period, 'Reactivated' FROM reactivated
    UNION ALL
    SELECT customer_id, year_code, period, 'New'
    FROM dim_customer JOIN periods ON first_purchase_date BETWEEN start_date AND end_date
    WHERE customer_id IN (SELECT customer_id FROM valid_accounts)
),

selected AS (
    SELECT
        year_code,
        period,
        cohort,
        dim_customer.customer_id IS NOT NULL AS is_listed,
        active.revenue,
        unnest([
            'All',
            if(is_listed, if(cohort IN ('Known', 'Lost'), known.channel, active.channel), NULL)
        ]) AS channel
    FROM members
    LEFT JOIN active_customers active USING (customer_id, year_code, period)
    LEFT JOIN known_customers known USING (customer_id, year_code, period)
    LEFT JOIN dim_customer USING (customer_id)
),

cells AS (
    SELECT *, unnest(['Online', 'Offline', 'Omni', 'All']) AS channel
    FROM (
        SELECT year_code, period, unnest(['New', 'Lost', 'Reactivated', 'Known']) AS cohort
        FROM periods
    )
)

SELECT
    DATE '2020-11-15' AS run_date,
    year_code,
    period,
    cohort,
    channel,
    count(is_listed) AS figure,
    count(*) FILTER (is_listed) AS members,
    count(*) FILTER (NOT is_listed) AS not_in_list,
    coalesce(sum(revenue) FILTER (is_listed), 0) AS revenue
FROM cells LEFT JOIN selected USING (year_code, period, cohort, channel)
GROUP BY ALL
