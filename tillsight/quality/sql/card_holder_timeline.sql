WITH entries AS (
    SELECT card_number, valid_from, max(customer_id) AS holder
    FROM customer_cards
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
),

spells AS (
    SELECT card_number, holder, min(valid_from) AS since
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY card_number ORDER BY valid_from)
                - row_number() OVER (PARTITION BY card_number, holder ORDER BY valid_from) AS streak
        FROM entries
    )
    GROUP BY card_number, holder, streak
)

SELECT
    card_number,
    (row_number() OVER in_order)::INT AS spell_number,
    holder AS customer_id,
    since AS valid_from,
    lead(since) OVER in_order - 1 AS valid_to,
    lag(holder) OVER in_order AS previous_customer_id
FROM spells
WINDOW in_order AS (PARTITION BY card_number ORDER BY since)
