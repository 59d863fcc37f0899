SELECT
    period,
    CASE
        WHEN cy.revenue > py.revenue THEN 'kept_up'
        WHEN cy.revenue < py.revenue THEN 'kept_down'
        WHEN cy.revenue = py.revenue THEN 'kept_flat'
        WHEN cy.revenue IS NULL THEN 'dropped'
        WHEN earliest < cy.first_date THEN 'gained_returning'
        ELSE 'gained_first_time'
    END AS movement,
    count(*) AS customers,
    coalesce(sum(cy.revenue), 0) AS cy_revenue,
    coalesce(sum(py.revenue), 0) AS py_revenue,
    cy_revenue - py_revenue AS revenue_change
FROM (FROM active_customers WHERE year_code = 'CY') cy
FULL JOIN (FROM active_customers WHERE year_code = 'PY') py USING (customer_id, period)
JOIN (SELECT customer_id, min(sale_date) AS earliest FROM purchases GROUP BY ALL)
    USING (customer_id)
GROUP BY period, movement
