WITH tickets AS (
    SELECT
        season_id,
        side,
        sum(amount) AS worth,
        100 * count(*) OVER (PARTITION BY season_id, side ORDER BY sum(amount))
            // count(*) OVER (PARTITION BY season_id, side) AS percent_at_or_below
    FROM purchases
    GROUP BY season_id, side, customer_id, transaction_id
)

SELECT
    season_id,
    side,
    count(*) AS tickets,
    sum(worth)::DOUBLE / count(*) AS mean_value,
    min(worth) FILTER (percent_at_or_below >= 10) AS p10,
    min(worth) FILTER (percent_at_or_below >= 50) AS p50,
    min(worth) FILTER (percent_at_or_below >= 90) AS p90,
    min(worth) FILTER (percent_at_or_below >= 99) AS p99,
    max(worth) AS max_value,
    count(*) FILTER (worth < 20) / count(*) AS micro_share
FROM tickets
GROUP BY ALL
