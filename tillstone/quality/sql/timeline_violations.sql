WITH events AS (
    SELECT 'order_before_registration' AS violation, order_id, customer_id, NULL::BIGINT AS payment_id,
        order_date AS event_date,
        (SELECT min(registration_date) FROM shop_customers c WHERE c.customer_id = o.customer_id) AS earliest_date
    FROM shop_orders o
    UNION ALL
    SELECT 'payment_before_order', order_id, NULL, payment_id,
        CASE WHEN regexp_full_match(payment_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
            THEN try_cast(trim(payment_date) AS DATE) END,
        (SELECT min(order_date) FROM shop_orders o WHERE o.order_id = p.order_id)
    FROM shop_payments p
)
SELECT *, (earliest_date - event_date)::INT AS days_early
FROM events
WHERE event_date < earliest_date
