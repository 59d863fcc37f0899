WITH placed AS (
    SELECT
        coalesce(channel, 'Unclassified') AS own_class,
        revenue AS spend,
        row_number() OVER (PARTITION BY channel ORDER BY revenue DESC, customer_id) AS place,
        count(*) OVER (PARTITION BY channel) AS class_size
    FROM active_customers
    WHERE year_code = 'CY' AND period = 'L12M'
),

deciles AS (
    SELECT
        own_class AS channel,
        (1 + 10 * (place - 1) // class_size)::INT AS decile,
        count(*) AS customers,
        sum(spend) AS revenue,
        min(spend) AS lowest_revenue,
        max(spend) AS highest_revenue
    FROM placed
    GROUP BY ALL
)

SELECT
    *,
    (sum(revenue) OVER (PARTITION BY channel ORDER BY decile))::DOUBLE
        / nullif(sum(revenue) OVER (PARTITION BY channel), 0) AS cumulative_share
FROM deciles
