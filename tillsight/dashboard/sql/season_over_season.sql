WITH early AS (
    SELECT *, season_id - if(season_id % 100 = 2, 1, 99) AS previous_season
    FROM purchases
    JOIN (SELECT season_id, min(date_value) AS opening FROM dim_date GROUP BY ALL) USING (season_id)
    WHERE sale_date < opening + 107
),

seasons AS (
    SELECT
        early.season_id,
        previous_season,
        count(DISTINCT early.customer_id) AS active,
        count(DISTINCT (early.customer_id, transaction_id)) AS tickets,
        sum(amount) AS revenue,
        count(DISTINCT earlier.customer_id) AS returning_customers
    FROM early
    LEFT JOIN (SELECT DISTINCT customer_id, season_id FROM early) earlier
        ON earlier.customer_id = early.customer_id AND earlier.season_id = previous_season
    GROUP BY ALL
)

SELECT
    own.season_id,
    own.active,
    own.tickets,
    own.revenue,
    100 * (own.revenue - previous.revenue)::DOUBLE / nullif(previous.revenue, 0) AS vs_previous_pct,
    100 * (own.revenue - year_ago.revenue)::DOUBLE / nullif(year_ago.revenue, 0)
        AS vs_last_year_pct,
    own.returning_customers
FROM seasons own
LEFT JOIN seasons previous ON previous.season_id = own.previous_season
LEFT JOIN seasons year_ago ON year_ago.season_id = own.season_id - 100
