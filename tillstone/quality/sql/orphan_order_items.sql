SELECT *, (quantity * price_at_purchase::DECIMAL(28, 2))::DECIMAL(29, 2) AS line_total
FROM shop_order_items i
WHERE NOT EXISTS (FROM shop_products p WHERE p.product_id = i.product_id)
