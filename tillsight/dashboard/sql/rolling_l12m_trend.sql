SELECT *, active - lag(active) OVER (ORDER BY run_date) AS active_change
FROM (
    SELECT
        run_date,
        count(DISTINCT customer_id) FILTER (sale_date >= run_date - INTERVAL 12 MONTH) AS active,
        count(DISTINCT customer_id) AS known,
        active / nullif(known, 0) AS loyalty_rate,
        coalesce(sum(amount) FILTER (sale_date >= run_date - INTERVAL 12 MONTH), 0) AS revenue
    FROM (SELECT DATE '2018-01-07' + 7 * range::INT AS run_date FROM range(150))
    LEFT JOIN purchases ON sale_date BETWEEN run_date - INTERVAL 24 MONTH AND run_date
    GROUP BY run_date
)
