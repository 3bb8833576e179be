SELECT 'order_status' AS column_name, order_status AS column_value FROM shop_orders
UNION SELECT 'payment_method', payment_method FROM shop_payments
UNION SELECT 'payment_status', payment_status FROM shop_payments
