WITH as_text AS (
    SELECT customer_id, coalesce(COLUMNS('_segment$|^is_valid|channel_')::VARCHAR, 'none')
    FROM customer_kpis
),

counts AS (
    SELECT
        column_name,
        column_value,
        count(*) AS row_count,
        count(DISTINCT customer_id) AS customers
    FROM (
        UNPIVOT as_text ON COLUMNS(* EXCLUDE customer_id) INTO NAME column_name VALUE column_value
    )
    GROUP BY ALL
    UNION ALL
    SELECT 'all', 'all', count(*), count(DISTINCT customer_id) FROM customer_kpis
)

SELECT *, row_count / nullif((SELECT count(*) FROM customer_kpis), 0) AS row_share FROM counts
