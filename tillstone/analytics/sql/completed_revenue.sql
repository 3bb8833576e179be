SELECT sum(quantity * price_at_purchase::DECIMAL(28, 2)) AS revenue
FROM shop_orders
JOIN shop_order_items USING (order_id)
WHERE order_status = 'Delivered'
