WITH store_days AS (
    SELECT store_id, date_value AS sale_date, count(*) AS lines
    FROM fact_sales
    JOIN dim_date ON date_key = transaction_date_key
    SEMI JOIN dim_store USING (store_id)
    WHERE date_value <= DATE '2020-11-15'
    GROUP BY ALL
),

chain_days AS (SELECT sale_date, sum(lines) AS lines FROM store_days GROUP BY ALL),

gaps AS (
    SELECT
        store_id,
        sale_date + 1 AS gap_start,
        lead(sale_date - 1, 1, DATE '2020-11-15') OVER (PARTITION BY store_id ORDER BY sale_date)
            AS gap_end
    FROM store_days
    QUALIFY gap_end >= greatest(gap_start, DATE '2019-11-15')
),

year_before AS (
    SELECT store_id, gap_start, gap_end, min(sale_date) AS since, sum(lines) AS store_lines
    FROM gaps JOIN store_days USING (store_id)
    WHERE sale_date BETWEEN gap_start - 366 AND gap_start - 1
    GROUP BY ALL
)

SELECT
    store_id,
    gap_start,
    gap_end,
    gap_end - gap_start + 1 AS days,
    store_lines * sum(lines) FILTER (sale_date >= gap_start)
        / sum(lines) FILTER (sale_date < gap_start) AS expected_lines,
    gap_end = DATE '2020-11-15' AS is_ongoing
FROM year_before JOIN chain_days ON sale_date BETWEEN since AND gap_end
GROUP BY store_id, gap_start, gap_end, store_lines
HAVING expected_lines >= 10
