SELECT *, lag(month_start) OVER (PARTITION BY customer_id ORDER BY month_start)
    AS previous_active_month
FROM (
    SELECT
        customer_id,
        date_trunc('month', sale_date)::DATE AS month_start,
        sum(amount) AS revenue,
        sum(online_amount) AS online_revenue,
        sum(quantity)::BIGINT AS items,
        count(DISTINCT transaction_id) AS tickets,
        min(sale_date) AS first_date,
        max(sale_date) AS last_date
    FROM purchases
    GROUP BY ALL
)
