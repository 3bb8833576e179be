SELECT category_name, product_name, sum(quantity * price_at_purchase::DECIMAL(28, 2)) AS revenue,
    rank() OVER (PARTITION BY category_name ORDER BY revenue DESC NULLS LAST) AS rank
FROM shop_categories
JOIN shop_products USING (category_id)
JOIN shop_order_items USING (product_id)
GROUP BY category_name, product_name
