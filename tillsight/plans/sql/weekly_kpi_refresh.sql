SELECT * FROM customer_kpis
