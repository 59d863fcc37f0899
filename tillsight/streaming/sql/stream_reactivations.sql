SELECT
    customer_id,
    sale_date AS comeback_date,
    lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS previous_date,
    (sale_date - previous_date)::INT AS dormant_days,
    sum(amount) AS comeback_revenue
FROM purchases
GROUP BY customer_id, sale_date
QUALIFY previous_date < sale_date - INTERVAL 12 MONTH
