WITH used (check_name, dimension, key) AS (
    SELECT 'unlisted_customer', 'customer', customer_id::VARCHAR FROM fact_sales
    UNION ALL SELECT 'unlisted_date', 'date', transaction_date_key::VARCHAR FROM fact_sales
    UNION ALL SELECT 'unlisted_store', 'store', store_id FROM fact_sales
    UNION ALL SELECT 'unlisted_product', 'product', product_id::VARCHAR FROM fact_sales
    UNION ALL
    SELECT 'unlisted_first_purchase', 'date', first_purchase_date_key::VARCHAR
    FROM dim_customer
    WHERE first_purchase_date_key IS NOT NULL
    UNION ALL
    SELECT 'unlisted_card_holder', 'customer', customer_id::VARCHAR
    FROM customer_cards
    WHERE customer_id IS NOT NULL
),

listed (dimension, key) AS (
    SELECT 'customer', customer_id::VARCHAR FROM dim_customer
    UNION ALL SELECT 'date', date_key::VARCHAR FROM dim_date
    UNION ALL SELECT 'store', store_id FROM dim_store
    UNION ALL SELECT 'product', product_id::VARCHAR FROM dim_product
)

SELECT check_name, key AS key_value, count(*) AS occurrences
FROM used ANTI JOIN listed USING (dimension, key)
GROUP BY ALL
UNION ALL
SELECT 'repeated_' || dimension, key, count(*) FROM listed GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'multi_code_customer', customer_id::VARCHAR, count(*)
FROM (SELECT DISTINCT customer_id, customer_code FROM fact_sales WHERE customer_id > 0)
GROUP BY customer_id
HAVING count(*) > 1
