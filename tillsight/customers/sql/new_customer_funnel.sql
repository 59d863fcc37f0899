SELECT
    first_purchase_season,
    CASE
        WHEN customer_id <= 0 THEN 'anonymous'
        WHEN data_source IS DISTINCT FROM 'MAIN' THEN 'other_source'
        WHEN first_purchase_season IS NULL THEN 'no_first_season'
        WHEN first_purchase_season < 201601 THEN 'too_early'
        WHEN best_transaction_amount IS NULL THEN 'no_sales'
        WHEN best_transaction_amount < 20 THEN 'below_threshold'
        WHEN customer_id NOT IN (SELECT customer_id FROM usable_lines) THEN 'no_usable_lines'
        WHEN customer_id NOT IN (SELECT customer_id FROM admitted_lines) THEN 'duplicate_card'
        WHEN customer_id NOT IN (SELECT customer_id FROM valid_accounts) THEN 'not_positive'
        ELSE 'valid'
    END AS outcome,
    count(*) AS customers
FROM customer_seasons LEFT JOIN first_season_buyers USING (customer_id, first_purchase_season)
GROUP BY first_purchase_season, outcome
