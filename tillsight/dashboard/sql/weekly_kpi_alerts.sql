WITH traded AS (
    SELECT
        store_id,
        date_trunc('week', sale_date)::DATE + 6 AS week_end,
        sum(amount) AS amount,
        count(DISTINCT customer_id) AS customers
    FROM purchases
    GROUP BY ALL
),

weeks AS (
    SELECT
        store_id,
        week_end,
        coalesce(amount, 0) AS revenue,
        coalesce(customers, 0) AS active,
        sum(revenue) OVER recent AS recent_revenue,
        if(count(DISTINCT revenue) OVER recent > 1, stddev_samp(revenue) OVER recent, NULL)
            AS spread,
        lag(revenue, 52) OVER (PARTITION BY store_id ORDER BY week_end) AS py_revenue
    FROM (
        SELECT store_id, DATE '2020-11-15' - 7 * unnest(range(105))::INT AS week_end FROM dim_store
    )
    LEFT JOIN traded USING (store_id, week_end)
    WINDOW recent AS (
        PARTITION BY store_id ORDER BY week_end ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    )
)

SELECT
    store_id,
    week_end,
    revenue,
    active,
    recent_revenue::DOUBLE / 8 AS baseline,
    py_revenue,
    (revenue - baseline) / spread AS z_score,
    recent_revenue > 0 AND 80 * revenue < 7 * recent_revenue
        AND py_revenue > 0 AND 10 * revenue < 7 * py_revenue AS alert
FROM weeks
WHERE week_end >= DATE '2019-11-17'
