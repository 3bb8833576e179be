WITH s0 AS (SELECT order_id, product_id FROM shop_order_items),
s1 AS (SELECT order_id, category_id FROM s0 JOIN shop_products USING (product_id)),
s2 AS (SELECT order_id FROM s1 JOIN shop_categories USING (category_id)),
s3 AS (SELECT customer_id FROM s2 JOIN shop_orders USING (order_id)),
s4 AS (SELECT customer_id FROM s3 JOIN shop_customers USING (customer_id)),
steps (step_no, joined_entity, rows_in, rows_lost, rows_out) AS (
    SELECT 1, 'products', (SELECT count(*) FROM s0),
        (SELECT count(*) FROM s0 ANTI JOIN shop_products USING (product_id)), (SELECT count(*) FROM s1)
    UNION ALL
    SELECT 2, 'categories', (SELECT count(*) FROM s1),
        (SELECT count(*) FROM s1 ANTI JOIN shop_categories USING (category_id)), (SELECT count(*) FROM s2)
    UNION ALL
    SELECT 3, 'orders', (SELECT count(*) FROM s2),
        (SELECT count(*) FROM s2 ANTI JOIN shop_orders USING (order_id)), (SELECT count(*) FROM s3)
    UNION ALL
    SELECT 4, 'customers', (SELECT count(*) FROM s3),
        (SELECT count(*) FROM s3 ANTI JOIN shop_customers USING (customer_id)), (SELECT count(*) FROM s4)
)
SELECT step_no, joined_entity, rows_in, rows_lost, rows_out - rows_in + rows_lost AS rows_added, rows_out
FROM steps
