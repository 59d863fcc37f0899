WITH contributions AS (
    SELECT
        customer_id,
        year_code,
        period,
        channel,
        unnest(['active', 'revenue', 'items', 'tickets']) AS figure,
        unnest([1, revenue, items, tickets]) AS value
    FROM active_customers
    UNION ALL SELECT customer_id, year_code, period, channel, 'known', 1 FROM known_customers
    UNION ALL SELECT customer_id, year_code, period, channel, 'lost', 1 FROM lost
    UNION ALL SELECT customer_id, year_code, period, channel, 'reactivated', 1 FROM reactivated
    UNION ALL
    SELECT customer_id, year_code, period, channel, 'newcomers', 1
    FROM dim_customer
    JOIN periods ON first_purchase_date BETWEEN start_date AND end_date
    LEFT JOIN active_customers USING (customer_id, year_code, period)
    WHERE customer_id IN (SELECT customer_id FROM valid_accounts)
),

selected AS (
    SELECT year_code, period, 'All' AS channel, figure, value FROM contributions
    UNION ALL
    SELECT year_code, period, channel, figure, value
    FROM contributions SEMI JOIN dim_customer USING (customer_id)
    WHERE channel IS NOT NULL
    UNION ALL
    SELECT year_code, period, unnest(['Online', 'Offline', 'Omni', 'All']), 'active', 0 FROM periods
),

figures AS (
    SELECT
        year_code,
        period,
        channel,
        coalesce(COLUMNS(* EXCLUDE (year_code, period, channel)), 0)::DOUBLE
    FROM (
        PIVOT selected
        ON figure IN (
            'active', 'known', 'lost', 'reactivated', 'newcomers', 'revenue', 'items', 'tickets'
        )
        USING sum(value)
        GROUP BY year_code, period, channel
    )
),

measures AS (
    SELECT
        year_code,
        period,
        channel,
        unnest(map_entries(MAP {
            'active': active,
            'known': known,
            'lost': lost,
            'reactivated': reactivated,
            'new': newcomers,
            'revenue': revenue,
            'loyalty_rate': active / nullif(known, 0),
            'revenue_per_active': revenue / nullif(active, 0),
            'tickets_per_active': tickets / nullif(active, 0),
            'revenue_per_ticket': revenue / nullif(tickets, 0),
            'items_per_ticket': items / nullif(tickets, 0),
            'revenue_per_item': revenue / nullif(items, 0)
        }), recursive := true)
    FROM figures
)

SELECT
    period,
    channel,
    key AS measure,
    cy.value AS cy_value,
    py.value AS py_value,
    cy_value - py_value AS variance,
    100 * variance / nullif(py_value, 0) AS variance_pct
FROM measures cy JOIN measures py USING (period, channel, key)
WHERE cy.year_code = 'CY' AND py.year_code = 'PY'
