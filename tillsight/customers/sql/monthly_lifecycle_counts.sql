WITH visits AS (
    SELECT DISTINCT customer_id, date_trunc('month', sale_date) AS visited FROM purchases
),

months AS (
    SELECT unnest(generate_series(min(visited), max(visited), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM visits
),

standing AS (
    SELECT
        month_start,
        customer_id,
        date_diff('month', max(visited), month_start) AS idle_months,
        date_diff('month', max(visited) FILTER (visited < month_start), month_start) AS gap
    FROM months JOIN visits ON visited <= month_start
    GROUP BY month_start, customer_id
)

SELECT
    month_start,
    count(*) FILTER (idle_months = 0 AND gap IS NULL) AS first_time,
    count(*) FILTER (idle_months = 0 AND gap <= 12) AS retained,
    count(*) FILTER (idle_months = 0 AND gap > 12) AS reactivated,
    count(*) FILTER (idle_months = 12) AS lost,
    count(*) FILTER (idle_months < 12) AS customer_base
FROM standing
GROUP BY ALL
