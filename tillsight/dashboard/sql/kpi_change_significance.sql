WITH parts AS (
    SELECT
        customer_id,
        period,
        year_code,
        unnest([
            'active', 'revenue', 'revenue_per_active', 'tickets_per_active',
            'revenue_per_ticket', 'items_per_ticket', 'revenue_per_item'
        ]) AS measure,
        unnest([1, revenue, revenue, tickets, revenue, items, revenue])::DOUBLE AS numerator,
        unnest([NULL, NULL, 1, 1, tickets, tickets, items])::DOUBLE AS denominator
    FROM active_customers
),

-- How far each customer moves a KPI, to the first order.
influences AS (
    SELECT
        *,
        sum(denominator) OVER everybody AS divisor,
        sum(numerator) OVER everybody / coalesce(divisor, 1) AS kpi,
        coalesce((numerator - kpi * denominator) / divisor, numerator) AS influence
    FROM parts
    WINDOW everybody AS (PARTITION BY period, year_code, measure)
),

customers AS (
    SELECT
        period,
        measure,
        if(measure IN ('active', 'revenue'), 0, NULL) AS without_purchases,
        max(kpi) FILTER (year_code = 'CY') AS cy,
        max(kpi) FILTER (year_code = 'PY') AS py,
        sum(if(year_code = 'CY', influence, -influence)) AS influence_on_change
    FROM influences
    GROUP BY period, measure, customer_id
)

SELECT
    period,
    measure,
    coalesce(max(cy), without_purchases) AS cy_value,
    coalesce(max(py), without_purchases) AS py_value,
    sqrt(sum(influence_on_change ** 2)) AS standard_error,
    (cy_value - py_value) / nullif(standard_error, 0) AS z_score,
    abs(z_score) > 1.96 AS is_significant
FROM customers
GROUP BY period, measure, without_purchases
