SELECT * EXCLUDE (qualifying_transactions), best_transaction_amount >= 20 AS is_qualified
FROM first_season_buyers
