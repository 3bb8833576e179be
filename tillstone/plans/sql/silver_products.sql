SELECT *, CASE WHEN stock_quantity > 0 THEN 'in_stock' ELSE 'out_of_stock' END AS stock_status
FROM shop_products
