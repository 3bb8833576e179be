SELECT product_id, product_name, sum(quantity * price_at_purchase::DECIMAL(28, 2)) AS total_revenue
FROM shop_products
JOIN shop_order_items USING (product_id)
GROUP BY product_id, product_name
ORDER BY total_revenue DESC NULLS LAST, product_id
