SELECT
    grouping(channel) = 0 AS by_channel,
    grouping(department_code) = 0 AS by_department,
    grouping(category_age_desc) = 0 AS by_age,
    channel,
    department_code,
    category_age_desc,
    count(DISTINCT customer_id) AS active,
    count(DISTINCT (customer_id, transaction_id)) AS tickets,
    sum(quantity)::BIGINT AS items,
    sum(amount) AS revenue
FROM last_twelve_months
JOIN (
    SELECT customer_id, coalesce(channel, 'Unclassified') AS channel
    FROM active_customers
    WHERE year_code = 'CY' AND period = 'L12M'
) USING (customer_id)
LEFT JOIN dim_product USING (product_id)
GROUP BY CUBE (channel, department_code, category_age_desc)
HAVING count(*) > 0
