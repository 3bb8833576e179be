SELECT order_id, product_id, product_name, quantity, price_at_purchase,
    (quantity * price_at_purchase::DECIMAL(28, 2))::DECIMAL(29, 2) AS line_total, category_name
FROM shop_order_items
JOIN shop_products USING (product_id)
JOIN shop_categories USING (category_id)
