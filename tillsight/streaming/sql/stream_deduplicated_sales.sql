SELECT DISTINCT * EXCLUDE (loaded_at) FROM fact_sales
