WITH buyers AS (
    SELECT
        store_id,
        date_trunc('month', sale_date)::DATE AS month_start,
        customer_id,
        count(DISTINCT transaction_id) AS visits,
        sum(amount) AS spend
    FROM counted_lines
    WHERE quantity > 0
    GROUP BY ALL
)

SELECT
    store_id,
    month_start,
    sum(visits)::BIGINT AS tickets,
    sum(if(customer_id > 0, visits, 0))::BIGINT AS identified_tickets,
    sum(spend) AS revenue,
    sum(if(customer_id > 0, spend, 0)) AS identified_revenue,
    identified_tickets / tickets AS identified_share,
    first(customer_id ORDER BY visits DESC, customer_id) FILTER (customer_id > 0)
        AS top_customer_id,
    max(visits) FILTER (customer_id > 0) / identified_tickets AS top_customer_share
FROM buyers
GROUP BY store_id, month_start
