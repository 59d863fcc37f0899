WITH RECURSIVE links AS (
    SELECT *
    FROM (
        SELECT own.customer_id, other.customer_id AS linked_id
        FROM customer_cards own JOIN customer_cards other USING (card_number)
        UNION SELECT customer_id, customer_code FROM fact_sales
        UNION SELECT customer_code, customer_id FROM fact_sales
    )
    WHERE customer_id > 0 AND linked_id > 0
),

reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM links
    UNION
    SELECT linked_id, origin FROM reached JOIN links USING (customer_id) WHERE origin < linked_id
),

grouped AS (
    SELECT *, coalesce(lowest, customer_id) AS group_id
    FROM window_totals
    LEFT JOIN (SELECT customer_id, min(origin) AS lowest FROM reached GROUP BY ALL)
        USING (customer_id)
)

SELECT
    period,
    count(*) FILTER (window_kind = 'regular') AS active,
    count(*) FILTER (window_kind = 'known') AS known,
    count(DISTINCT group_id) FILTER (window_kind = 'regular') AS merged_active,
    count(DISTINCT group_id) FILTER (window_kind = 'known') AS merged_known,
    active / nullif(known, 0) AS loyalty_rate,
    merged_active / nullif(merged_known, 0) AS merged_loyalty_rate
FROM periods LEFT JOIN grouped USING (year_code, period)
WHERE year_code = 'CY'
GROUP BY period
