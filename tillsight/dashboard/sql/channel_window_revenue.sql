WITH windows AS (
    SELECT
        period,
        unnest(['CY', 'CY', 'PY', 'PY']) AS year_code,
        unnest(['regular', 'known', 'regular', 'known']) AS window_kind,
        cy_start - to_years(unnest([0, 1, 1, 2])) AS since,
        DATE '2020-01-31' - to_years(unnest([0, 0, 1, 1])) AS until
    FROM (
        VALUES
            ('L12M', DATE '2019-01-31'),
            ('FYTD', DATE '2019-02-01'),
            ('STD', DATE '2019-08-01'),
            ('YTD', DATE '2020-01-01')
    ) starts (period, cy_start)
)

SELECT
    customer_id,
    year_code,
    period,
    window_kind,
    sum(online_amount) AS online_revenue,
    sum(offline_amount) AS offline_revenue,
    ['Online', 'Offline', 'Omni'][(online_revenue > 0)::INT + 2 * (offline_revenue > 0)::INT]
        AS channel
FROM purchases JOIN windows ON sale_date BETWEEN since AND until
GROUP BY customer_id, year_code, period, window_kind
