WITH report_dates AS (SELECT DATE '2020-02-01' + range::INT AS report_date FROM range(289)),

this_year AS (
    SELECT
        report_date,
        coalesce(sum(amount) FILTER (sale_date = report_date), 0) AS day_revenue,
        coalesce(sum(amount), 0) AS revenue,
        count(DISTINCT customer_id) AS active
    FROM report_dates LEFT JOIN purchases ON sale_date BETWEEN DATE '2020-02-01' AND report_date
    GROUP BY ALL
),

last_year AS (
    SELECT
        report_date,
        coalesce(sum(amount), 0) AS py_revenue,
        count(DISTINCT customer_id) AS py_active
    FROM report_dates
    LEFT JOIN purchases ON sale_date BETWEEN DATE '2019-02-01' AND report_date - INTERVAL 12 MONTH
    GROUP BY ALL
)

SELECT *, 100 * (revenue - py_revenue)::DOUBLE / nullif(py_revenue, 0) AS revenue_variance_pct
FROM this_year JOIN last_year USING (report_date)
