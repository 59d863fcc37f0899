WITH run_dates AS (
    SELECT last_day(DATE '2019-11-01' + to_months(range::INT)) AS run_date FROM range(12)
),

windows AS (
    SELECT
        run_date,
        unnest(['channel_l12m', 'channel_fytd', 'channel_std', 'channel_ytd']) AS column_name,
        unnest([
            run_date - INTERVAL 12 MONTH,
            date_trunc('month', run_date) - to_months(((month(run_date) + 10) % 12)::INT),
            date_trunc('month', run_date) - to_months(((month(run_date) + 10) % 6)::INT),
            date_trunc('year', run_date)
        ]) AS since
    FROM run_dates
),

classes AS (
    SELECT
        run_date,
        customer_id,
        column_name,
        ['Online', 'Offline', 'Omni'][
            (sum(online_amount) > 0)::INT + 2 * (sum(offline_amount) > 0)::INT
        ] AS channel
    FROM purchases JOIN windows ON sale_date BETWEEN since AND run_date
    GROUP BY ALL
)

PIVOT classes
ON column_name IN ('channel_l12m', 'channel_fytd', 'channel_std', 'channel_ytd')
USING max(channel)
GROUP BY run_date, customer_id
