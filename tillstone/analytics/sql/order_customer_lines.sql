SELECT order_id, customer_id, product_id, product_name, category_name, quantity,
    (quantity * price_at_purchase::DECIMAL(28, 2))::DECIMAL(29, 2) AS line_total
FROM shop_order_items
JOIN shop_products USING (product_id)
JOIN shop_categories USING (category_id)
JOIN shop_orders USING (order_id)
