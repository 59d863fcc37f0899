WITH ends AS (
    SELECT
        date_value AS run_date,
        unnest(['CY', 'PY']) AS year_code,
        unnest([date_value, (date_value - INTERVAL 12 MONTH)::DATE]) AS end_date
    FROM dim_date
),

starts AS (
    SELECT
        *,
        unnest(['L12M', 'FYTD', 'STD', 'YTD']) AS period,
        unnest([
            end_date - INTERVAL 12 MONTH,
            date_trunc('year', end_date - INTERVAL 1 MONTH) + INTERVAL 1 MONTH,
            date_trunc('month', end_date) - to_months(((month(end_date) + 10) % 6)::INT),
            date_trunc('year', end_date)
        ]) AS since
    FROM ends
)

SELECT *, (end_date - start_date + 1)::INT AS days
FROM (
    SELECT
        run_date,
        year_code,
        period,
        unnest(['regular', 'known']) AS window_kind,
        unnest([since, since - INTERVAL 12 MONTH])::DATE AS start_date,
        end_date
    FROM starts
)
