SELECT *, lines / sum(lines) OVER (PARTITION BY season_id) AS line_share
FROM (
    SELECT
        season_id,
        CASE
            WHEN date_key IS NULL THEN 'unlisted_date'
            WHEN customer_id <= 0 THEN 'anonymous'
            WHEN quantity < 0 THEN 'return'
            WHEN quantity = 0 OR quantity IS NULL THEN 'no_quantity'
            WHEN sale.data_source IS NULL THEN 'null_source'
            WHEN sale.data_source = 'EXCLUDE' THEN 'excluded_source'
            WHEN store.store_id IS NULL THEN 'unlisted_store'
            ELSE 'counted'
        END AS bucket,
        count(*) AS lines,
        count(*) - count(net_amount) AS null_amounts,
        coalesce(sum(net_amount), 0) AS amount
    FROM fact_sales sale
    LEFT JOIN dim_date ON date_key = transaction_date_key
    LEFT JOIN dim_store store ON store.store_id = sale.store_id
    GROUP BY ALL
)
