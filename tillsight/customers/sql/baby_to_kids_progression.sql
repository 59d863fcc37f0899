WITH history AS (
    SELECT *, coalesce(contains(category_age_desc, 'BABY'), false) AS is_baby
    FROM purchases JOIN dim_product USING (product_id)
    WHERE sale_date <= DATE '2020-11-15'
),

starts AS (
    SELECT customer_id, min(sale_date) AS started, arg_min(season_id, sale_date) AS start_season
    FROM history
    WHERE is_baby
    GROUP BY ALL
),

waits AS (
    SELECT
        customer_id,
        start_season,
        min(sale_date - started)
            FILTER (department_code = 'K' AND NOT is_baby AND sale_date > started) AS days_taken
    FROM starts JOIN history USING (customer_id)
    GROUP BY ALL
)

SELECT
    start_season,
    count(*) AS customers,
    count(days_taken) AS progressed,
    count(*) FILTER (days_taken <= 365) AS within_one_year,
    median(days_taken)::DOUBLE AS median_days
FROM waits
GROUP BY ALL
