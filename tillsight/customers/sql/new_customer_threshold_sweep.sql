SELECT
    first_purchase_season,
    threshold,
    count(*) AS buyers,
    count(*) FILTER (best_transaction_amount >= threshold) AS qualifying,
    qualifying / buyers AS qualifying_share
FROM (SELECT *, unnest(range(0, 101, 5))::INT AS threshold FROM first_season_buyers)
GROUP BY first_purchase_season, threshold
