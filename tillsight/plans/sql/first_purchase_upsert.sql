WITH compared AS (
    SELECT
        *,
        CASE
            WHEN earliest IS NULL THEN 'keep'
            WHEN dim_customer.customer_id IS NULL THEN 'insert'
            WHEN first_purchase_date <= earliest
                AND first_purchase_date IN (SELECT date_value FROM dim_date) THEN 'keep'
            ELSE 'update'
        END AS action
    FROM dim_customer
    FULL JOIN (
        SELECT
            customer_id,
            min(sale_date) AS earliest,
            arg_min(transaction_date_key, sale_date) AS earliest_key
        FROM purchases
        GROUP BY ALL
    ) USING (customer_id)
)

SELECT
    customer_id,
    if(action = 'keep', first_purchase_date, earliest) AS first_purchase_date,
    if(action = 'keep', first_purchase_date_key, earliest_key) AS first_purchase_date_key,
    data_source,
    action
FROM compared
