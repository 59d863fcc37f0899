WITH windows AS (
    SELECT period, run_date, if(period = 'L12M', run_date - INTERVAL 12 MONTH, start_date) AS since
    FROM (
        SELECT *, unnest([end_date - 7, end_date]) AS run_date FROM periods WHERE year_code = 'CY'
    )
),

classes AS (
    PIVOT (
        SELECT
            run_date,
            customer_id,
            period,
            ['Online', 'Offline', 'Omni'][
                (sum(online_amount) > 0)::INT + 2 * (sum(offline_amount) > 0)::INT
            ] AS channel
        FROM purchases JOIN windows ON sale_date BETWEEN since AND run_date
        GROUP BY ALL
    )
    ON period IN ('L12M', 'FYTD', 'STD', 'YTD')
    USING max(channel)
    GROUP BY run_date, customer_id
)

SELECT
    customer_id,
    CASE
        WHEN was.run_date IS NULL THEN 'insert'
        WHEN now.run_date IS NULL THEN 'delete'
        ELSE 'update'
    END AS action,
    was.l12m AS old_channel_l12m,
    now.l12m AS channel_l12m,
    now.fytd AS channel_fytd,
    now.std AS channel_std,
    now.ytd AS channel_ytd
FROM (FROM classes WHERE run_date = DATE '2020-11-08') was
FULL JOIN (FROM classes WHERE run_date = DATE '2020-11-15') now USING (customer_id)
WHERE action <> 'update'
    OR [was.l12m, was.fytd, was.std, was.ytd]
        IS DISTINCT FROM [now.l12m, now.fytd, now.std, now.ytd]
