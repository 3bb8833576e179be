WITH customers AS (
    FROM shop_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY name, email, city, state, registration_date) = 1
), categories AS (
    SELECT category_id, min(category_name) AS category_name FROM shop_categories GROUP BY category_id
), products AS (
    FROM shop_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name, category_id, seller_id) = 1
), kept_orders AS (
    FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY customer_id, order_date, order_status) = 1
)
SELECT i.order_id, order_date, order_status, c.customer_id, state, p.product_id, category_name, s.seller_id, quantity,
    (quantity * price_at_purchase::DECIMAL(28, 2))::DECIMAL(29, 2) AS line_total
FROM shop_order_items i
LEFT JOIN kept_orders o ON o.order_id = i.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN categories g ON g.category_id = p.category_id
LEFT JOIN (SELECT DISTINCT seller_id FROM shop_sellers) s ON s.seller_id = p.seller_id
