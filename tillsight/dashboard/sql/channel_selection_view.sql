WITH yearly AS (
    SELECT
        year_code,
        period,
        count(*) FILTER (window_kind = 'regular') AS active,
        count(*) FILTER (window_kind = 'known') AS known,
        active / nullif(known, 0) AS loyalty_rate,
        coalesce(sum(revenue) FILTER (window_kind = 'regular'), 0) AS revenue
    FROM periods
    LEFT JOIN (
        FROM window_totals SEMI JOIN dim_customer USING (customer_id) WHERE channel = 'Online'
    ) USING (year_code, period)
    GROUP BY year_code, period
)

SELECT
    period,
    'Online' AS channel,
    cy.* EXCLUDE (year_code, period),
    py.active AS py_active,
    py.known AS py_known,
    py.loyalty_rate AS py_loyalty_rate,
    py.revenue AS py_revenue
FROM yearly cy JOIN yearly py USING (period)
WHERE cy.year_code = 'CY' AND py.year_code = 'PY'
