WITH figures AS (
    SELECT
        store_id,
        year_code,
        period,
        count(DISTINCT customer_id)::DOUBLE AS active,
        count(DISTINCT (customer_id, transaction_id))::DOUBLE AS tickets,
        sum(quantity)::DOUBLE AS items,
        sum(amount)::DOUBLE AS revenue
    FROM purchases JOIN periods ON sale_date BETWEEN start_date AND end_date
    GROUP BY ALL
),

cells AS (
    SELECT *, unnest(['L12M', 'FYTD', 'STD', 'YTD']) AS period
    FROM (SELECT store_id, unnest(['CY', 'PY']) AS year_code FROM dim_store)
),

measures AS (
    SELECT
        cells.*,
        unnest(map_entries(MAP {
            'active': coalesce(active, 0),
            'tickets': coalesce(tickets, 0),
            'items': coalesce(items, 0),
            'revenue': coalesce(revenue, 0),
            'revenue_per_ticket': revenue / tickets
        }), recursive := true)
    FROM cells LEFT JOIN figures USING (store_id, year_code, period)
)

SELECT
    store_id,
    period,
    key AS measure,
    cy.value AS cy_value,
    py.value AS py_value,
    cy_value - py_value AS variance,
    100 * variance / nullif(py_value, 0) AS variance_pct
FROM measures cy JOIN measures py USING (store_id, period, key)
WHERE cy.year_code = 'CY' AND py.year_code = 'PY'
