SELECT update_id,
    coalesce(greatest((SELECT max(order_id) FROM shop_orders), (SELECT max(order_id) FROM shop_order_updates)), 0)
        + row_number() OVER (ORDER BY changed_at, update_id) AS order_id,
    customer_id, order_date, order_status
FROM (SELECT DISTINCT * FROM shop_order_updates WHERE order_id IS NULL)
