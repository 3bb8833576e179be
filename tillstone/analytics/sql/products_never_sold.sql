SELECT product_id, product_name, seller_id, stock_quantity,
    (stock_quantity * price::DECIMAL(28, 2))::DECIMAL(29, 2) AS stock_value
FROM shop_products p
WHERE NOT EXISTS (FROM shop_order_items i WHERE i.product_id = p.product_id)
