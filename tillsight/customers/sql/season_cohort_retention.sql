WITH members AS (
    SELECT
        customer_id,
        first_purchase_season AS cohort_season,
        count(*) OVER (PARTITION BY first_purchase_season) AS cohort_size
    FROM customer_seasons
    WHERE customer_id > 0 AND first_purchase_season >= 201601
),

activity AS (
    SELECT
        cohort_season,
        season_id,
        cohort_size,
        count(DISTINCT customer_id) AS active,
        sum(amount) AS revenue
    FROM purchases JOIN members USING (customer_id)
    WHERE sale_date <= DATE '2020-11-15' AND season_id >= cohort_season
    GROUP BY ALL
)

SELECT
    cohort_season,
    season_id,
    (
        SELECT count(DISTINCT day.season_id)::INT
        FROM dim_date day
        WHERE day.season_id > cohort_season AND day.season_id <= activity.season_id
    ) AS seasons_since,
    cohort_size,
    active,
    active / cohort_size AS retention,
    revenue,
    (sum(revenue) OVER (PARTITION BY cohort_season ORDER BY season_id))::DOUBLE / cohort_size
        AS cumulative_revenue_per_member
FROM activity
