WITH changes AS (
    SELECT order_id, customer_id, order_date, order_status
    FROM shop_order_updates
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
), merged AS (
    SELECT * FROM shop_orders ANTI JOIN changes USING (order_id)
    UNION ALL
    SELECT changes.* FROM changes LEFT JOIN shop_orders USING (order_id)
)
SELECT customer_id, name, order_id, order_date, order_status, product_id, product_name, category_name, quantity,
    (quantity * price_at_purchase::DECIMAL(28, 2))::DECIMAL(29, 2) AS line_total
FROM shop_customers
JOIN merged USING (customer_id)
JOIN shop_order_items USING (order_id)
JOIN shop_products USING (product_id)
JOIN shop_categories USING (category_id)
