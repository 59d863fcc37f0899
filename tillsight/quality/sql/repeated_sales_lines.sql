SELECT *, net_amount::DECIMAL(28, 2) * (copies - 1) AS excess_amount
FROM (
    SELECT
        * EXCLUDE (loaded_at),
        count(*) AS copies,
        min(loaded_at) AS first_loaded_at,
        max(loaded_at) AS last_loaded_at
    FROM fact_sales
    GROUP BY ALL
)
WHERE copies > 1
