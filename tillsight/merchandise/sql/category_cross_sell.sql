WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS tickets
    FROM (
        SELECT DISTINCT
            customer_id, transaction_id, department_code || '/' || category_name AS category
        FROM last_twelve_months JOIN dim_product USING (product_id)
        WHERE category IS NOT NULL
    )
)

SELECT
    *,
    tickets_both * (SELECT count(DISTINCT (customer_id, transaction_id)) FROM contents)
        / (tickets_a * tickets_b) AS lift
FROM (
    SELECT
        a.category AS category_a,
        b.category AS category_b,
        a.tickets AS tickets_a,
        b.tickets AS tickets_b,
        count(*) AS tickets_both
    FROM contents a JOIN contents b USING (customer_id, transaction_id)
    WHERE a.category < b.category
    GROUP BY ALL
)
