SELECT
    year_code,
    period,
    customer_id,
    last_date_before,
    first_date AS comeback_date,
    (first_date - last_date_before)::INT AS dormant_days,
    revenue,
    tickets
FROM reactivated
