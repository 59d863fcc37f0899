WITH members AS (
    SELECT
        customer_id,
        coalesce(family_segment, 'none') AS family_segment,
        omni_segment,
        sum(first_season_revenue) AS first_season,
        sum(baby_revenue) AS baby
    FROM valid_accounts
    GROUP BY ALL
),

spends AS (SELECT customer_id, sum(amount) AS spend FROM last_twelve_months GROUP BY ALL)

SELECT
    family_segment,
    omni_segment,
    count(*) AS customers,
    sum(first_season) AS first_season_revenue,
    sum(baby) AS baby_revenue,
    count(spend) AS active,
    coalesce(sum(spend), 0) AS revenue,
    active / customers AS active_share,
    revenue::DOUBLE / nullif(active, 0) AS revenue_per_active
FROM members LEFT JOIN spends USING (customer_id)
GROUP BY family_segment, omni_segment
