SELECT * FROM fact_sales ANTI JOIN latest_feed_records USING (transaction_id, line_number)
UNION ALL
SELECT * EXCLUDE (action, feed_id, versions) FROM latest_feed_records WHERE action = 'U'
