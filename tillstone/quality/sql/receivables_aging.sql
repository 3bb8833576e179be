WITH bills AS (
    SELECT order_id, sum(quantity * price_at_purchase::DECIMAL(28, 2)) AS due
    FROM (SELECT DISTINCT * FROM shop_order_items)
    GROUP BY order_id
), payments AS (
    SELECT DISTINCT payment_id, order_id, payment_method,
        CASE WHEN regexp_full_match(amount, ' *-?[0-9]{1,16}([.][0-9]{1,2})? *')
            THEN try_cast(trim(amount) AS DECIMAL(18, 2)) END AS amount,
        CASE WHEN regexp_full_match(payment_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
            THEN try_cast(trim(payment_date) AS DATE) END AS payment_date
    FROM shop_payments
    WHERE payment_status = 'Success'
), receipts AS (
    SELECT order_id, sum(amount) AS paid, bool_or(amount IS NULL) AS unread FROM payments GROUP BY order_id
), delivered AS (
    SELECT order_id, (SELECT max(order_date) FROM shop_orders) - min(order_date) AS age
    FROM shop_orders
    WHERE order_status = 'Delivered' AND order_date IS NOT NULL
    GROUP BY order_id
), balances AS (
    SELECT age, coalesce(due, 0) - coalesce(paid, 0) AS owed, coalesce(unread, false) AS unread
    FROM delivered
    LEFT JOIN bills USING (order_id)
    LEFT JOIN receipts USING (order_id)
)
SELECT CASE WHEN age > 365 THEN 366 WHEN age > 90 THEN 91 WHEN age > 60 THEN 61 WHEN age > 30 THEN 31 ELSE 0 END
        AS from_days,
    count(*) FILTER (NOT unread) AS order_count, coalesce(sum(owed) FILTER (NOT unread), 0) AS amount_owed,
    count(*) FILTER (unread) AS unverified_orders, coalesce(sum(owed) FILTER (unread), 0) AS unverified_amount
FROM balances
WHERE owed > 0
GROUP BY from_days
