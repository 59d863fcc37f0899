SELECT
    period,
    channel,
    (row_number() OVER (PARTITION BY period, channel ORDER BY sum(amount) DESC, product_id))::INT
        AS product_rank,
    product_id,
    product_name,
    sum(amount) AS revenue,
    sum(quantity)::BIGINT AS items,
    count(DISTINCT customer_id) AS buyers
FROM purchases
JOIN periods ON sale_date BETWEEN start_date AND end_date
JOIN active_customers USING (customer_id, year_code, period)
JOIN dim_product USING (product_id)
WHERE year_code = 'CY' AND channel IS NOT NULL
GROUP BY period, channel, product_id, product_name
QUALIFY product_rank <= 20
