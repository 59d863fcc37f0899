WITH due AS (
    SELECT *, epoch(loaded_at) < epoch(run_date + INTERVAL 30 HOUR) AS seen
    FROM (SELECT DATE '2020-01-05' + 7 * range::INT AS run_date FROM range(46))
    LEFT JOIN purchases ON sale_date BETWEEN DATE '2020-01-01' AND run_date
),

buyers AS (
    SELECT
        run_date,
        customer_id,
        sum(amount) FILTER (seen) AS reported,
        sum(amount) AS settled,
        count(*) FILTER (NOT seen) AS late,
        (sum(online_amount) > 0) <> (sum(if(seen, online_amount, 0)) > 0)
            OR (sum(offline_amount) > 0) <> (sum(if(seen, offline_amount, 0)) > 0) AS moved
    FROM due
    GROUP BY ALL
)

SELECT
    run_date,
    count(reported) AS reported_active,
    count(settled) AS final_active,
    coalesce(sum(reported), 0) AS reported_revenue,
    coalesce(sum(settled), 0) AS final_revenue,
    sum(late)::BIGINT AS late_lines,
    count(*) FILTER (moved) AS reclassified
FROM buyers
GROUP BY ALL
