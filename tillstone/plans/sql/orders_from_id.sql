SELECT *,
    CASE WHEN order_status = 'Delivered' THEN 1 ELSE 0 END AS is_completed,
    year(order_date)::INT AS order_year, month(order_date)::INT AS order_month
FROM shop_orders
WHERE order_id >= (SELECT min(order_id) FROM shop_orders WHERE order_date = (SELECT max(order_date) FROM shop_orders))
