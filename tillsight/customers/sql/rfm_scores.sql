SELECT *, concat(r_score, f_score, m_score) AS rfm_code
FROM (
    SELECT
        customer_id,
        (DATE '2020-11-15' - last_date)::INT AS recency_days,
        tickets AS frequency,
        revenue AS monetary,
        (1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER ())::INT AS r_score,
        (1 + 5 * (rank() OVER (ORDER BY tickets) - 1) // count(*) OVER ())::INT AS f_score,
        (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
    FROM known_customers
    WHERE year_code = 'CY' AND period = 'L12M'
)
