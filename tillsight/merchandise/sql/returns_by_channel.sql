WITH customers AS (
    SELECT
        period,
        bool_or(quantity > 0) AS has_bought,
        bool_or(quantity < 0) AS has_returned,
        sum(if(quantity > 0, amount, 0)) AS bought,
        sum(if(quantity < 0, -amount, 0)) AS refunded,
        (sum(if(quantity > 0, online_amount, 0)) > 0)::INT
            + 2 * (sum(if(quantity > 0, offline_amount, 0)) > 0)::INT AS sides,
        (sum(online_amount) > 0)::INT + 2 * (sum(offline_amount) > 0)::INT AS net_sides
    FROM counted_lines JOIN periods ON sale_date BETWEEN start_date AND end_date
    WHERE year_code = 'CY' AND customer_id > 0 AND quantity <> 0
    GROUP BY period, customer_id
)

SELECT
    period,
    if(has_bought, ['Unclassified', 'Online', 'Offline', 'Omni'][sides + 1], 'Inactive') AS channel,
    count(*) AS customers,
    count(*) FILTER (has_returned) AS customers_with_returns,
    sum(bought) AS revenue,
    sum(refunded) AS refunds,
    revenue - refunds AS net_revenue,
    refunds::DOUBLE / nullif(revenue, 0) AS refund_rate,
    count(*) FILTER (sides <> net_sides) AS reclassified
FROM customers
GROUP BY period, channel
