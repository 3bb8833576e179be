WITH links (entity, column_name) AS (
    VALUES ('products', 'category_id'), ('products', 'seller_id'), ('orders', 'customer_id'),
        ('order_items', 'order_id'), ('order_items', 'product_id'), ('payments', 'order_id')
), ids (entity, column_name, id, known) AS (
    SELECT 'products', 'category_id', category_id, category_id IN (SELECT category_id FROM shop_categories)
    FROM shop_products
    UNION ALL
    SELECT 'products', 'seller_id', seller_id, seller_id IN (SELECT seller_id FROM shop_sellers) FROM shop_products
    UNION ALL
    SELECT 'orders', 'customer_id', customer_id, customer_id IN (SELECT customer_id FROM shop_customers) FROM shop_orders
    UNION ALL
    SELECT 'order_items', 'order_id', order_id, order_id IN (SELECT order_id FROM shop_orders) FROM shop_order_items
    UNION ALL
    SELECT 'order_items', 'product_id', product_id, product_id IN (SELECT product_id FROM shop_products)
    FROM shop_order_items
    UNION ALL
    SELECT 'payments', 'order_id', order_id, order_id IN (SELECT order_id FROM shop_orders) FROM shop_payments
)
SELECT entity, column_name, count(ids.entity) AS row_count, count(ids.entity) - count(id) AS null_rows,
    count(id) FILTER (known IS NOT TRUE) AS orphan_rows,
    count(DISTINCT id) FILTER (known IS NOT TRUE) AS orphan_ids
FROM links
LEFT JOIN ids USING (entity, column_name)
GROUP BY entity, column_name
