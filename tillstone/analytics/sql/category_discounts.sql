SELECT category_name, count(*) AS line_count, count(*) FILTER (price_at_purchase < price) AS discounted_lines,
    avg((price - price_at_purchase)::DOUBLE / price::DOUBLE * 100) AS avg_discount,
    max((price - price_at_purchase)::DOUBLE / price::DOUBLE * 100) AS max_discount
FROM shop_order_items
JOIN shop_products USING (product_id)
JOIN shop_categories USING (category_id)
WHERE price > 0 AND price_at_purchase > 0
GROUP BY category_name
