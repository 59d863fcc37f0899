SELECT
    returned.transaction_id,
    returned.line_number,
    returned.customer_id,
    returned.product_id,
    returned.net_amount,
    returned.sale_date AS return_date,
    returned.side AS return_side,
    bought.transaction_id AS purchase_transaction_id,
    bought.sale_date AS purchase_date,
    bought.side AS purchase_side,
    (returned.sale_date - bought.sale_date)::INT AS days_held
FROM (
    SELECT *, row_number() OVER () AS return_number
    FROM counted_lines
    WHERE customer_id > 0 AND quantity < 0
) returned
LEFT JOIN purchases bought
    ON bought.customer_id = returned.customer_id
    AND bought.product_id = returned.product_id
    AND bought.sale_date <= returned.sale_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY return_number
    ORDER BY bought.sale_date DESC, bought.transaction_id DESC, bought.store_id DESC
)
