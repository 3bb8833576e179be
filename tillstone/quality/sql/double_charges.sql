WITH charges AS (
    SELECT order_id, try_cast(trim(amount) AS DECIMAL(18, 2)) AS charged, count(DISTINCT payment_id) AS charges
    FROM shop_payments
    WHERE payment_status = 'Success' AND regexp_full_match(amount, ' *-?[0-9]{1,16}([.][0-9]{1,2})? *')
    GROUP BY ALL
), bills AS (
    SELECT order_id, sum(quantity * price_at_purchase::DECIMAL(28, 2)) AS amount_due
    FROM shop_order_items
    GROUP BY order_id
)
SELECT order_id, amount_due, charged AS amount, charges, charged::DECIMAL(38, 2) * (charges - 1) AS excess_amount
FROM charges
JOIN bills USING (order_id)
WHERE charges > 1 AND charged > 0 AND charged >= amount_due
