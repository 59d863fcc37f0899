WITH RECURSIVE held AS (
    SELECT DISTINCT card_number, customer_id
    FROM customer_cards
    WHERE card_number IS NOT NULL AND customer_id > 0
),

reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM held
    UNION
    SELECT other.customer_id, origin
    FROM reached JOIN held own USING (customer_id) JOIN held other USING (card_number)
    WHERE origin < other.customer_id
),

members AS (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)

SELECT *
FROM members
JOIN (
    SELECT
        group_id,
        count(DISTINCT customer_id) AS group_size,
        count(DISTINCT card_number) AS group_cards
    FROM members JOIN held USING (customer_id)
    GROUP BY ALL
) USING (group_id)
