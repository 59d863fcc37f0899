WITH factors AS (
    SELECT
        year_code,
        period,
        coalesce(sum(revenue), 0) AS total,
        nullif(count(customer_id), 0) AS active,
        sum(tickets) / active AS frequency,
        sum(items) / sum(tickets) AS basket,
        total::DOUBLE / sum(items) AS price
    FROM periods LEFT JOIN active_customers USING (year_code, period)
    GROUP BY year_code, period
)

SELECT
    period,
    cy.total AS cy_revenue,
    py.total AS py_revenue,
    (cy.active - py.active) * py.frequency * py.basket * py.price AS active_effect,
    cy.active * (cy.frequency - py.frequency) * py.basket * py.price AS frequency_effect,
    cy.active * cy.frequency * (cy.basket - py.basket) * py.price AS basket_effect,
    cy.active * cy.frequency * cy.basket * (cy.price - py.price) AS price_effect
FROM factors cy JOIN factors py USING (period)
WHERE cy.year_code = 'CY' AND py.year_code = 'PY'
