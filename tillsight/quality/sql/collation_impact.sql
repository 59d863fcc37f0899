WITH folded AS (
    SELECT
        code,
        translate(rtrim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS plain
    FROM (
        SELECT store_id AS code FROM dim_store
        UNION SELECT unnest([store_id, data_source]) FROM fact_sales
    )
),

lines AS (
    SELECT 'exact' AS reading, customer_id, online, amount FROM last_twelve_months
    UNION ALL
    SELECT 'lenient', customer_id, store.plain IN ('801', '802', '803'), coalesce(net_amount, 0)
    FROM fact_sales
    JOIN dim_date ON date_key = transaction_date_key
    JOIN folded store ON store.code = store_id
    JOIN folded origin ON origin.code = data_source
    WHERE customer_id > 0 AND quantity > 0 AND origin.plain <> 'EXCLUDE'
        AND date_value BETWEEN DATE '2019-11-15' AND DATE '2020-11-15'
        AND store.plain IN (SELECT plain FROM dim_store JOIN folded ON code = store_id)
),

readings AS (
    SELECT
        reading,
        customer_id,
        sum(amount) AS revenue,
        sum(if(online, amount, 0)) AS web,
        ['Online', 'Offline', 'Omni'][(web > 0)::INT + 2 * (revenue > web)::INT] AS channel
    FROM lines
    GROUP BY reading, customer_id
)

SELECT
    customer_id,
    max(channel) FILTER (reading = 'exact') AS exact_channel,
    max(channel) FILTER (reading = 'lenient') AS lenient_channel,
    sum(if(reading = 'exact', revenue, 0)) AS exact_revenue,
    sum(if(reading = 'lenient', revenue, 0)) AS lenient_revenue
FROM readings
GROUP BY customer_id
HAVING exact_channel IS DISTINCT FROM lenient_channel OR exact_revenue <> lenient_revenue
