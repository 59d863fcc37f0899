SELECT
    customer_id,
    year(sale_date - INTERVAL 1 MONTH)::INT AS fiscal_year,
    sum(online_amount) AS online_revenue,
    sum(offline_amount) AS offline_revenue,
    ['Online', 'Offline', 'Omni'][(online_revenue > 0)::INT + 2 * (offline_revenue > 0)::INT]
        AS channel,
    max(sale_date) AS last_purchase_date
FROM purchases
GROUP BY customer_id, fiscal_year
