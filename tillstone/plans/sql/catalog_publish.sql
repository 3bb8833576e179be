WITH changes AS (
    SELECT order_id, customer_id
    FROM shop_order_updates
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
), silver_orders AS (
    SELECT 1 AS run_no, order_id, customer_id FROM shop_orders
    UNION ALL
    SELECT 2, order_id, customer_id FROM shop_orders ANTI JOIN changes USING (order_id)
    UNION ALL
    SELECT 2, changes.* FROM changes LEFT JOIN shop_orders USING (order_id)
), lines AS (
    SELECT order_id, category_name, quantity * price_at_purchase::DECIMAL(28, 2) AS total
    FROM shop_order_items
    JOIN shop_products USING (product_id)
    JOIN shop_categories USING (category_id)
), details AS (
    SELECT run_no, order_id, total FROM lines JOIN silver_orders USING (order_id) JOIN shop_customers USING (customer_id)
), exports (entity, row_count) AS (
    VALUES ('customers', (SELECT count(*) FROM shop_customers)), ('categories', (SELECT count(*) FROM shop_categories)),
        ('products', (SELECT count(*) FROM shop_products)), ('sellers', (SELECT count(*) FROM shop_sellers)),
        ('orders', (SELECT count(*) FROM shop_orders)), ('order_items', (SELECT count(*) FROM shop_order_items)),
        ('payments', (SELECT count(*) FROM shop_payments))
), runs (run_no) AS (
    VALUES (1), (2)
)
SELECT run_no, layer || entity AS table_name, row_count, NULL::DECIMAL(38, 2) AS revenue
FROM runs, exports, (VALUES ('bronze_'), ('silver_')) layers (layer)
WHERE layer || entity <> 'silver_orders'
UNION ALL
SELECT run_no, 'silver_orders', (SELECT count(*) FROM silver_orders s WHERE s.run_no = runs.run_no), NULL FROM runs
UNION ALL
SELECT run_no, 'gold_category_revenue', (SELECT count(DISTINCT [category_name]) FROM lines), (SELECT sum(total) FROM lines)
FROM runs
UNION ALL
SELECT run_no, 'gold_customer_orders_details', count(order_id), sum(total)
FROM runs
LEFT JOIN details USING (run_no)
GROUP BY run_no
