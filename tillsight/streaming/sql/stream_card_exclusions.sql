SELECT
    dedupe_id AS customer_id,
    count(*) AS repeated_cards,
    sum(duplicate_count)::BIGINT AS card_rows
FROM repeated_cards
WHERE dedupe_id IS NOT NULL
GROUP BY ALL
