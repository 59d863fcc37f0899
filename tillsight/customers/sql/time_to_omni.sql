WITH history AS (FROM purchases WHERE sale_date <= DATE '2020-11-15'),

converts AS (
    SELECT
        customer_id,
        min(sale_date) FILTER (online) AS first_online_date,
        min(sale_date) FILTER (NOT online) AS first_offline_date,
        greatest(first_online_date, first_offline_date) AS omni_date,
        ['Online', 'Both', 'Offline'][2 + sign(first_online_date - first_offline_date)]
            AS started_on,
        abs(first_online_date - first_offline_date)::INT AS days_to_omni
    FROM history
    GROUP BY customer_id
    HAVING count(DISTINCT side) = 2
)

SELECT
    converts.*,
    sum(if(sale_date BETWEEN omni_date - 365 AND omni_date - 1, amount, 0)) AS revenue_before,
    sum(if(sale_date BETWEEN omni_date + 1 AND omni_date + 365, amount, 0))
        FILTER (omni_date + 365 <= DATE '2020-11-15') AS revenue_after
FROM converts JOIN history USING (customer_id)
GROUP BY ALL
