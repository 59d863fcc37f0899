WITH RECURSIVE yearly AS (
    SELECT
        customer_id,
        year(sale_date - INTERVAL 1 MONTH) AS fiscal_year,
        ['Online', 'Offline', 'Omni'][
            (sum(online_amount) > 0)::INT + 2 * (sum(offline_amount) > 0)::INT
        ] AS own_class
    FROM purchases
    WHERE fiscal_year BETWEEN 2016 AND 2019
    GROUP BY ALL
),

paths AS (
    SELECT
        fiscal_year,
        coalesce(own_class, 'Inactive') AS channel,
        lead(channel) OVER (PARTITION BY customer_id ORDER BY fiscal_year) AS next_channel
    FROM (
        SELECT customer_id, unnest(generate_series(min(fiscal_year), 2019)) AS fiscal_year
        FROM yearly
        GROUP BY customer_id
    )
    LEFT JOIN yearly USING (customer_id, fiscal_year)
),

channels AS (SELECT unnest(['Online', 'Offline', 'Omni', 'Inactive']) AS channel),

shares AS (
    SELECT
        channel,
        coalesce(next_channel, channel) AS destination,
        count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share
    FROM channels LEFT JOIN (FROM paths WHERE next_channel IS NOT NULL) USING (channel)
    GROUP BY channel, next_channel
),

projection AS (
    SELECT 0 AS step, channel, count(fiscal_year)::DOUBLE AS expected_customers
    FROM channels LEFT JOIN (FROM paths WHERE fiscal_year = 2019) USING (channel)
    GROUP BY channel
    UNION ALL
    SELECT step + 1, destination, sum(expected_customers * share)
    FROM projection
    JOIN (FROM shares UNION ALL SELECT channel, channel, 0 FROM channels) USING (channel)
    WHERE step < 10
    GROUP BY step, destination
)

SELECT * FROM projection
