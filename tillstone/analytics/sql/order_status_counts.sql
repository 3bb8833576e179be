SELECT order_status, count(*) AS order_count FROM shop_orders GROUP BY order_status
