SELECT
    year_code,
    period,
    count(DISTINCT dim_customer.customer_id) AS first_time_customers,
    count(DISTINCT valid_accounts.customer_id) AS new_customers,
    coalesce(sum(first_season_revenue), 0) AS first_season_revenue
FROM periods
LEFT JOIN dim_customer ON customer_id > 0 AND first_purchase_date BETWEEN start_date AND end_date
LEFT JOIN valid_accounts USING (customer_id)
GROUP BY ALL
