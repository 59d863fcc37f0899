SELECT feed_id, file_name, raw_line, reason, field_count FROM feed_verdicts WHERE reason IS NOT NULL
