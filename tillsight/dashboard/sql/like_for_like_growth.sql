WITH store_years AS (
    SELECT
        period,
        year_code,
        store_id,
        sum(amount) AS revenue,
        count(DISTINCT last_day(sale_date)) FILTER (
            date_trunc('month', sale_date) >= start_date AND last_day(sale_date) <= end_date
        ) = date_diff('month', start_date - 1, end_date + 1) - 1 AS traded_throughout
    FROM purchases JOIN periods ON sale_date BETWEEN start_date AND end_date
    GROUP BY period, year_code, store_id, start_date, end_date
),

stores AS (
    SELECT
        period,
        CASE
            WHEN bool_and(year_code = 'CY') THEN 'opened'
            WHEN bool_and(year_code = 'PY') THEN 'closed'
            WHEN bool_and(traded_throughout) THEN 'comparable'
            ELSE 'interrupted'
        END AS store_status,
        sum(if(year_code = 'CY', revenue, 0)) AS cy,
        sum(if(year_code = 'PY', revenue, 0)) AS py
    FROM store_years
    GROUP BY period, store_id
)

SELECT
    period,
    store_status,
    count(*) AS stores,
    sum(cy) AS cy_revenue,
    sum(py) AS py_revenue,
    cy_revenue - py_revenue AS variance,
    100 * variance::DOUBLE / nullif(py_revenue, 0) AS variance_pct
FROM stores
GROUP BY period, store_status
