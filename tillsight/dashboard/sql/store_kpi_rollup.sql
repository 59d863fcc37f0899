SELECT
    period,
    ['store', 'region', 'total'][1 + grouping(store_region) + grouping(store_id)] AS level,
    store_region,
    store_id,
    count(DISTINCT customer_id) AS active,
    count(DISTINCT (customer_id, transaction_id)) AS tickets,
    sum(quantity)::BIGINT AS items,
    sum(amount) AS revenue,
    revenue::DOUBLE / active AS revenue_per_active,
    revenue::DOUBLE / tickets AS revenue_per_ticket
FROM purchases JOIN periods ON sale_date BETWEEN start_date AND end_date
WHERE year_code = 'CY'
GROUP BY period, ROLLUP (store_region, store_id)
