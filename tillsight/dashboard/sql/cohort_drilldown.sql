WITH members AS (
    SELECT customer_id, year_code, period, 'Known' AS cohort FROM known_customers
    UNION ALL SELECT customer_id, year_code, period, 'Lost' FROM lost
    UNION ALL SELECT customer_id, year_code, period, 'Reactivated' FROM reactivated
    UNION ALL
    SELECT customer_id, year_code, period, 'New'
    FROM dim_customer JOIN periods ON first_purchase_date BETWEEN start_date AND end_date
    WHERE customer_id IN (SELECT customer_id FROM valid_accounts)
)

SELECT
    period,
    cohort,
    customer_id,
    if(cohort IN ('Known', 'Lost'), known.channel, active.channel) AS channel,
    first_purchase_date,
    coalesce(active.revenue, 0) AS revenue
FROM members
JOIN dim_customer USING (customer_id)
LEFT JOIN active_customers active USING (customer_id, year_code, period)
LEFT JOIN known_customers known USING (customer_id, year_code, period)
WHERE year_code = 'CY'
