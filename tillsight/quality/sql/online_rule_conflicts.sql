SELECT
    customer_id,
    ['Online', 'Offline', 'Omni'][
        (sum(online_amount) > 0)::INT + 2 * (sum(offline_amount) > 0)::INT
    ] AS list_channel,
    ['Online', 'Offline', 'Omni'][
        (sum(if(has_prefix, amount, 0)) > 0)::INT + 2 * (sum(if(has_prefix, 0, amount)) > 0)::INT
    ] AS prefix_channel,
    sum(if(has_prefix, offline_amount, 0)) AS disputed_revenue,
    count(DISTINCT store_id) FILTER (has_prefix AND NOT online) AS disputed_stores
FROM (SELECT *, starts_with(store_id, '8') AS has_prefix FROM last_twelve_months)
GROUP BY customer_id
HAVING list_channel IS DISTINCT FROM prefix_channel
