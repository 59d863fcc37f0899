-- Definitions shared by the jobs' plain SQL statements, for the run date 2020-11-15.
WITH counted_lines AS (
    SELECT
        sale.*,
        day.date_value AS sale_date,
        day.season_id,
        store.store_region,
        coalesce(sale.net_amount, 0) AS amount,
        sale.store_id IN ('801', '802', '803') AS online,
        if(online, 'Online', 'Offline') AS side,
        if(online, amount, 0) AS online_amount,
        if(online, 0, amount) AS offline_amount
    FROM fact_sales sale
    JOIN dim_date day ON day.date_key = sale.transaction_date_key
    JOIN dim_store store ON store.store_id = sale.store_id
    WHERE sale.data_source <> 'EXCLUDE'
),

purchases AS (SELECT * FROM counted_lines WHERE customer_id > 0 AND quantity > 0),

last_twelve_months AS (
    SELECT * FROM purchases WHERE sale_date BETWEEN DATE '2019-11-15' AND DATE '2020-11-15'
),

periods AS (
    SELECT
        year_code,
        period,
        (cy_start - shift)::DATE AS start_date,
        (DATE '2020-11-15' - shift)::DATE AS end_date,
        (start_date - INTERVAL 12 MONTH)::DATE AS known_start
    FROM (
        SELECT *, unnest(['CY', 'PY']) AS year_code, to_years(unnest([0, 1])) AS shift
        FROM (
            VALUES
                ('L12M', DATE '2019-11-15'),
                ('FYTD', DATE '2020-02-01'),
                ('STD', DATE '2020-08-01'),
                ('YTD', DATE '2020-01-01')
        ) starts (period, cy_start)
    )
),

-- One row per customer and window in which they purchased. Here and in the statements, a class is
-- picked from a list by the sides with positive revenue, and position 0 gives null.
window_totals AS (
    SELECT
        customer_id,
        year_code,
        period,
        window_kind,
        sum(amount) AS revenue,
        sum(online_amount) AS online_revenue,
        sum(offline_amount) AS offline_revenue,
        sum(quantity)::BIGINT AS items,
        count(DISTINCT transaction_id) AS tickets,
        min(sale_date) AS first_date,
        max(sale_date) AS last_date,
        ['Online', 'Offline', 'Omni'][(online_revenue > 0)::INT + 2 * (offline_revenue > 0)::INT]
            AS channel
    FROM purchases
    JOIN (
        SELECT
            *,
            unnest(['regular', 'known']) AS window_kind,
            unnest([start_date, known_start]) AS since
        FROM periods
    ) ON sale_date BETWEEN since AND end_date
    GROUP BY customer_id, year_code, period, window_kind
),

active_customers AS (SELECT * FROM window_totals WHERE window_kind = 'regular'),

known_customers AS (SELECT * FROM window_totals WHERE window_kind = 'known'),

lost AS (
    SELECT * FROM known_customers ANTI JOIN active_customers USING (customer_id, year_code, period)
),

reactivated AS (
    SELECT *
    FROM active_customers
    JOIN (
        SELECT customer_id, year_code, period, max(sale_date) AS last_date_before
        FROM purchases JOIN periods ON sale_date < start_date
        GROUP BY customer_id, year_code, period, known_start
        HAVING last_date_before < known_start
    ) USING (customer_id, year_code, period)
),

class_columns AS (
    PIVOT (
        SELECT
            customer_id,
            channel,
            if(year_code = 'PY', 'py_', '') || if(window_kind = 'known', 'known_', '')
                || 'channel_' || lower(period) AS column_name
        FROM window_totals
    )
    ON column_name IN (
        'channel_l12m', 'channel_fytd', 'channel_std', 'channel_ytd',
        'py_channel_l12m', 'py_channel_fytd', 'py_channel_std', 'py_channel_ytd',
        'known_channel_l12m', 'known_channel_fytd', 'known_channel_std', 'known_channel_ytd',
        'py_known_channel_l12m', 'py_known_channel_fytd', 'py_known_channel_std',
        'py_known_channel_ytd'
    )
    USING max(channel)
    GROUP BY customer_id
),

customer_seasons AS (
    SELECT dim_customer.*, season_id AS first_purchase_season
    FROM dim_customer LEFT JOIN dim_date ON date_key = first_purchase_date_key
),

first_season_lines AS (
    SELECT sale.*, first_purchase_date_key, first_purchase_season, coalesce(net_amount, 0) AS amount
    FROM fact_sales sale
    JOIN customer_seasons customer USING (customer_id)
    JOIN dim_date ON date_key = transaction_date_key AND season_id = first_purchase_season
    WHERE customer_id > 0 AND customer.data_source = 'MAIN' AND first_purchase_season >= 201601
),

first_season_buyers AS (
    SELECT
        customer_id,
        first_purchase_season,
        count(*) AS transactions,
        count(*) FILTER (net >= 20) AS qualifying_transactions,
        max(net) AS best_transaction_amount
    FROM (
        SELECT customer_id, first_purchase_season, transaction_id, sum(amount) AS net
        FROM first_season_lines
        GROUP BY ALL
    )
    GROUP BY ALL
),

repeated_cards AS (
    SELECT *
    FROM (
        SELECT card_number, max(customer_id) AS dedupe_id, count(*) AS duplicate_count
        FROM customer_cards
        GROUP BY ALL
    )
    WHERE duplicate_count > 1
),

usable_lines AS (
    SELECT *
    FROM first_season_lines JOIN dim_product USING (product_id)
    WHERE store_id IN (SELECT store_id FROM dim_store WHERE data_source = 'MAIN')
),

admitted_lines AS (
    SELECT * FROM usable_lines ANTI JOIN repeated_cards ON dedupe_id = customer_code
),

valid_accounts AS (
    SELECT
        customer_id,
        customer_code,
        first_purchase_date_key,
        first_purchase_season,
        min(transaction_date_key) AS first_season_purchase_key,
        max(transaction_date_key) AS last_season_purchase_key,
        sum(amount) AS first_season_revenue,
        sum(if(starts_with(store_id, '8'), amount, 0)) AS revenue_online,
        first_season_revenue - revenue_online AS revenue_offline,
        sum(if(contains(category_age_desc, 'BABY'), amount, 0)) AS baby_revenue,
        sum(if(department_code = 'K', amount, 0)) AS kids_revenue,
        sum(if(department_code = 'W', amount, 0)) AS womens_revenue,
        sum(if(department_code = 'M', amount, 0)) AS mens_revenue,
        nullif(
            if(kids_revenue > 0, 'K', '') || if(womens_revenue > 0, 'W', '')
                || if(mens_revenue > 0, 'M', ''),
            ''
        ) AS family_segment,
        ['Online', 'Offline', 'Omni'][(revenue_online > 0)::INT + 2 * (revenue_offline > 0)::INT]
            AS omni_segment
    FROM admitted_lines
    SEMI JOIN (FROM first_season_buyers WHERE qualifying_transactions > 0) USING (customer_id)
    GROUP BY customer_id, customer_code, first_purchase_date_key, first_purchase_season
    HAVING first_season_revenue > 0
),

customer_kpis AS (
    SELECT
        customer_id,
        first_purchase_date,
        first_purchase_season,
        first_season_purchase_key,
        first_season_revenue,
        family_segment,
        omni_segment,
        baby_revenue,
        (first_season_revenue IS NOT NULL)::INT AS is_valid_new_customer,
        class_columns.* EXCLUDE (customer_id),
        TIMESTAMP '2020-11-15 00:00:00' AS last_updated
    FROM dim_customer
    LEFT JOIN valid_accounts USING (customer_id)
    LEFT JOIN class_columns USING (customer_id)
),

feed_verdicts AS (
    SELECT
        *,
        string_split(raw_line, ';') AS fields,
        if(raw_line <> '', len(fields), 0)::INT AS field_count,
        CASE
            WHEN field_count = 0 THEN 'empty'
            WHEN field_count <> 11 THEN 'field_count'
            WHEN fields[1] NOT IN ('U', 'D') THEN 'bad_action'
            WHEN '' IN (fields[2], fields[3], fields[4], fields[6]) THEN 'missing_key'
            WHEN NOT regexp_full_match(
                raw_line,
                '.;-?[0-9]{1,18};-?[0-9]{1,9}(;(-?[0-9]{1,18})?){3};[^;]*;(-?[0-9]{1,18})?;'
                    || '(-?[0-9]{1,9})?;(-?[0-9]{1,16}(\.[0-9]{1,2})?)?;[^;]*'
            ) THEN 'bad_number'
        END AS reason
    FROM sales_feed
),

latest_feed_records AS (
    SELECT
        try_cast(fields[2] AS BIGINT) AS transaction_id,
        try_cast(fields[3] AS INT) AS line_number,
        try_cast(fields[4] AS BIGINT) AS customer_id,
        try_cast(fields[5] AS BIGINT) AS customer_code,
        try_cast(fields[6] AS BIGINT) AS transaction_date_key,
        nullif(fields[7], '') AS store_id,
        try_cast(fields[8] AS BIGINT) AS product_id,
        try_cast(fields[9] AS INT) AS quantity,
        try_cast(fields[10] AS DECIMAL(18, 2)) AS net_amount,
        nullif(fields[11], '') AS data_source,
        fields[1] AS action,
        feed_id,
        count(*) OVER same_line AS versions,
        received_at
    FROM feed_verdicts
    WHERE reason IS NULL
    WINDOW same_line AS (PARTITION BY transaction_id, line_number)
    QUALIFY feed_id = max(feed_id) OVER same_line
)

