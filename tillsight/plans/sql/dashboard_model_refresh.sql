SELECT
    sale.* EXCLUDE (transaction_date_key, data_source, loaded_at),
    sale.data_source AS sale_source,
    date_value AS sale_date,
    season_id,
    year(date_value - INTERVAL 1 MONTH)::INT AS fiscal_year,
    first_purchase_date,
    customer.data_source AS customer_source,
    first_purchase_season,
    store_region,
    department_code,
    category_age_desc,
    CASE
        WHEN store.store_id IN ('801', '802', '803') THEN 'Online'
        WHEN store.store_id IS NOT NULL THEN 'Offline'
    END AS side,
    date_key IS NOT NULL AND customer.customer_id IS NOT NULL AND store.store_id IS NOT NULL
        AND product.product_id IS NOT NULL AS keys_listed
FROM fact_sales sale
LEFT JOIN dim_date ON date_key = transaction_date_key
LEFT JOIN customer_seasons customer ON customer.customer_id = sale.customer_id
LEFT JOIN dim_store store ON store.store_id = sale.store_id
LEFT JOIN dim_product product ON product.product_id = sale.product_id
