SELECT
    period,
    coalesce(frozen.channel, 'Unclassified') AS channel,
    count(DISTINCT customer_id) AS active,
    sum(amount) AS revenue,
    sum(quantity)::BIGINT AS items,
    count(DISTINCT (customer_id, transaction_id)) AS tickets,
    sum(if(sale_date > end_date, amount, 0)) AS revenue_since_refresh
FROM purchases
JOIN periods
    ON sale_date BETWEEN if(period = 'L12M', DATE '2019-11-20', start_date) AND DATE '2020-11-20'
LEFT JOIN (FROM active_customers SEMI JOIN dim_customer USING (customer_id)) frozen
    USING (customer_id, year_code, period)
WHERE year_code = 'CY'
GROUP BY ALL
