SELECT order_id, product_id, count(*) AS row_count
FROM shop_order_items
GROUP BY order_id, product_id
HAVING count(*) > 1
