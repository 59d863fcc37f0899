SELECT
    year_code,
    period,
    coalesce(sum(amount), 0) AS revenue,
    coalesce(sum(quantity), 0)::BIGINT AS items,
    count(DISTINCT (customer_id, transaction_id)) FILTER (customer_id IS NOT NULL) AS tickets,
    count(DISTINCT customer_id) AS active,
    revenue::DOUBLE / nullif(active, 0) AS revenue_per_active,
    tickets / nullif(active, 0) AS tickets_per_active,
    revenue::DOUBLE / nullif(tickets, 0) AS revenue_per_ticket,
    items / nullif(tickets, 0) AS items_per_ticket,
    revenue::DOUBLE / nullif(items, 0) AS revenue_per_item
FROM periods LEFT JOIN purchases ON sale_date BETWEEN start_date AND end_date
GROUP BY year_code, period
