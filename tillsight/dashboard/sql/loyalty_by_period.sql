SELECT
    year_code,
    period,
    start_date,
    end_date,
    count(DISTINCT customer_id) FILTER (sale_date >= start_date) AS active,
    count(DISTINCT customer_id) AS known,
    known - active AS lost,
    active / nullif(known, 0) AS loyalty_rate
FROM periods LEFT JOIN purchases ON sale_date BETWEEN known_start AND end_date
GROUP BY year_code, period, start_date, end_date
