SELECT customer_id, name, order_id, order_date, order_status, product_id, product_name, category_name, quantity,
    (quantity * price_at_purchase::DECIMAL(28, 2))::DECIMAL(29, 2) AS line_total
FROM shop_customers
JOIN shop_orders USING (customer_id)
JOIN shop_order_items USING (order_id)
JOIN shop_products USING (product_id)
JOIN shop_categories USING (category_id)
