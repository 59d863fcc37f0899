SELECT
    sale_date,
    side,
    count(*) AS lines,
    sum(amount) AS revenue,
    sum(quantity)::BIGINT AS items,
    count(DISTINCT customer_id) AS active,
    count(DISTINCT (customer_id, transaction_id)) AS tickets,
    count(*) FILTER (epoch(loaded_at) >= epoch(sale_date + 2)) AS late_lines
FROM purchases
GROUP BY ALL
