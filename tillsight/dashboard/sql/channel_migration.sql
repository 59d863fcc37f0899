SELECT *, customers / sum(customers) OVER (PARTITION BY period, py_channel) AS share_of_py_channel
FROM (
    SELECT
        period,
        if(py.revenue IS NULL, 'Inactive', coalesce(py.channel, 'Unclassified')) AS py_channel,
        if(cy.revenue IS NULL, 'Inactive', coalesce(cy.channel, 'Unclassified')) AS cy_channel,
        count(*) AS customers,
        coalesce(sum(py.revenue), 0) AS py_revenue,
        coalesce(sum(cy.revenue), 0) AS cy_revenue
    FROM (FROM active_customers WHERE year_code = 'CY') cy
    FULL JOIN (FROM active_customers WHERE year_code = 'PY') py USING (customer_id, period)
    GROUP BY ALL
)
