SELECT * FROM customer_kpis ORDER BY last_updated DESC, COLUMNS(*) ASC NULLS FIRST LIMIT 10
