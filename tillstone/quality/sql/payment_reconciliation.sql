WITH due AS (
    SELECT order_id, coalesce(sum(quantity * price_at_purchase::DECIMAL(28, 2)), 0) AS due
    FROM shop_order_items
    WHERE order_id IS NOT NULL
    GROUP BY order_id
), paid AS (
    SELECT order_id, coalesce(sum(
        CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]{1,16}([.][0-9]{1,2})?')
            THEN try_cast(amount AS DECIMAL(18, 2)) END), 0) AS paid
    FROM shop_payments
    WHERE order_id IS NOT NULL AND payment_status = 'Success'
    GROUP BY order_id
)
SELECT order_id, coalesce(due, 0) AS amount_due, coalesce(paid, 0) AS amount_paid,
    amount_paid - amount_due AS difference,
    CASE WHEN due IS NULL THEN 'no_lines' WHEN paid IS NULL THEN 'unpaid' WHEN paid = due THEN 'matched'
        WHEN paid < due THEN 'underpaid' ELSE 'overpaid' END AS outcome
FROM due
FULL JOIN paid USING (order_id)
