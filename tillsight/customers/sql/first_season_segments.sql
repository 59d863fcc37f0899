SELECT customer_id, customer_code, first_purchase_season, family_segment, omni_segment
FROM valid_accounts
