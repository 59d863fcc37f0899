SELECT customer_id, channel_l12m, channel_fytd, channel_std, channel_ytd
FROM class_columns SEMI JOIN last_twelve_months USING (customer_id)
