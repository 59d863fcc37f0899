SELECT * EXCLUDE (received_at) FROM latest_feed_records
