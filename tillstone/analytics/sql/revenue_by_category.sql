SELECT category_name, sum(quantity * price_at_purchase::DECIMAL(28, 2)) AS total_revenue
FROM shop_order_items
JOIN shop_products USING (product_id)
JOIN shop_categories USING (category_id)
GROUP BY category_name
