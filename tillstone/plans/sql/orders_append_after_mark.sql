SELECT order_id, customer_id, order_date, order_status,
    CASE WHEN EXISTS (FROM shop_orders o WHERE o.order_id = u.order_id) THEN 'known'
        WHEN order_date IS NULL THEN 'undated'
        WHEN order_date <= (SELECT max(order_date) FROM shop_orders) THEN 'late'
        ELSE 'appended' END AS outcome
FROM shop_order_updates u
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
