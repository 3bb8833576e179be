SELECT seller_id, seller_name, sum(quantity * price_at_purchase::DECIMAL(28, 2)) AS total_revenue
FROM shop_order_items
JOIN shop_products USING (product_id)
JOIN shop_sellers USING (seller_id)
GROUP BY seller_id, seller_name
ORDER BY total_revenue DESC NULLS LAST, seller_id
