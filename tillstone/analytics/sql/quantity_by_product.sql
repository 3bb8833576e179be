SELECT product_id, product_name, sum(quantity)::BIGINT AS total_quantity
FROM shop_products
JOIN shop_order_items USING (product_id)
GROUP BY product_id, product_name
ORDER BY total_quantity DESC NULLS LAST, product_id
