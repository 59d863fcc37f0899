WITH recruited AS (
    SELECT
        first(store_id ORDER BY sale_date, store_id) AS store_id,
        customer_id IN (SELECT customer_id FROM valid_accounts) AS is_new,
        count(DISTINCT sale_date) AS purchase_days,
        sum(amount) AS spend
    FROM last_twelve_months JOIN dim_customer USING (customer_id)
    WHERE first_purchase_date BETWEEN DATE '2019-11-15' AND DATE '2020-11-15'
    GROUP BY customer_id
)

SELECT
    store_id,
    count(*) AS recruits,
    count(*) FILTER (is_new) AS new_customers,
    count(*) FILTER (purchase_days > 1) AS repeat_customers,
    sum(spend) AS revenue,
    new_customers / recruits AS new_share,
    repeat_customers / recruits AS repeat_share,
    revenue::DOUBLE / recruits AS revenue_per_recruit
FROM recruited
GROUP BY store_id
