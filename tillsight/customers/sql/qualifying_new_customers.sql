SELECT customer_id, first_purchase_season, qualifying_transactions
FROM first_season_buyers
WHERE qualifying_transactions > 0
