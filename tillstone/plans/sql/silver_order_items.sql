SELECT *, (quantity * price_at_purchase::DECIMAL(28, 2))::DECIMAL(29, 2) AS line_total
FROM shop_order_items
