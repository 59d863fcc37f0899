WITH history AS (
    SELECT *, min(sale_date) OVER (PARTITION BY customer_id) AS first_day
    FROM purchases
    WHERE sale_date <= DATE '2020-11-15'
),

waits AS (
    SELECT
        list(DISTINCT side) FILTER (sale_date = first_day) AS sides,
        if(len(sides) = 2, 'Both', sides[1]) AS first_side,
        min(sale_date) FILTER (sale_date > first_day) AS second_day,
        (coalesce(second_day, DATE '2020-11-15') - first_day)::INT AS wait_days
    FROM history
    GROUP BY customer_id, first_day
),

steps AS (
    SELECT
        step.*,
        count(*) AS at_risk,
        count(second_day) FILTER (waits.wait_days = step.wait_days) AS came_back
    FROM (SELECT DISTINCT first_side, wait_days FROM waits WHERE second_day IS NOT NULL) step
    JOIN waits ON waits.first_side = step.first_side AND waits.wait_days >= step.wait_days
    GROUP BY step.first_side, step.wait_days
)

SELECT
    *,
    product(1 - came_back / at_risk) OVER (PARTITION BY first_side ORDER BY wait_days)
        AS still_waiting
FROM steps
