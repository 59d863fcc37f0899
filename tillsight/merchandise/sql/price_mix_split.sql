WITH sold AS (
    SELECT
        department_code,
        sum(amount) FILTER (year_code = 'PY') AS r0,
        sum(amount) FILTER (year_code = 'CY') AS r1,
        sum(quantity) FILTER (year_code = 'PY') AS q0,
        sum(quantity) FILTER (year_code = 'CY') AS q1,
        count(DISTINCT year_code) = 2 AS continuing
    FROM purchases
    JOIN periods ON period = 'FYTD' AND sale_date BETWEEN start_date AND end_date
    JOIN dim_product USING (product_id)
    GROUP BY department_code, product_id
)

SELECT
    department_code,
    sum(coalesce(r1, 0) - coalesce(r0, 0)) AS revenue_change,
    coalesce(
        sum(q1 - q0)::DOUBLE * sum(r0) FILTER (continuing) / sum(q0) FILTER (continuing), 0
    ) AS volume_effect,
    coalesce(sum(r1 - q1 * r0::DOUBLE / q0), 0) AS price_effect,
    coalesce(sum(r1 - r0), 0) - volume_effect - price_effect AS mix_effect,
    coalesce(sum(r1) FILTER (NOT continuing), 0) AS added_revenue,
    coalesce(sum(r0) FILTER (NOT continuing), 0) AS dropped_revenue
FROM sold
GROUP BY department_code
