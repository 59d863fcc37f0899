SELECT
    period,
    coalesce(known.channel, 'Unclassified') AS known_channel,
    if(active.revenue IS NULL, 'Lost', coalesce(active.channel, 'Unclassified')) AS channel,
    count(*) AS customers,
    coalesce(sum(active.revenue), 0) AS revenue
FROM known_customers known LEFT JOIN active_customers active USING (customer_id, year_code, period)
WHERE year_code = 'CY'
GROUP BY ALL
