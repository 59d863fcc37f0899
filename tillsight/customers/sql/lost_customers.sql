SELECT
    period,
    customer_id,
    last_date AS last_purchase_date,
    revenue AS lookback_revenue,
    tickets AS lookback_tickets,
    channel AS known_channel,
    row_number() OVER (PARTITION BY period ORDER BY revenue DESC, customer_id) AS value_rank
FROM lost
WHERE year_code = 'CY'
