SELECT
    customer_id,
    last_date AS last_purchase_date,
    min(coming_day) AS lost_on,
    channel,
    revenue
FROM active_customers
JOIN (SELECT DATE '2020-11-15' + unnest(range(1, 57))::INT AS coming_day)
    ON last_date < coming_day - INTERVAL 12 MONTH
WHERE year_code = 'CY' AND period = 'L12M'
GROUP BY ALL
