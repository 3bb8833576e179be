WITH per_key (entity, key_value, row_count, distinct_rows) AS (
    SELECT 'customers', customer_id, count(*), count(DISTINCT t) FROM shop_customers t GROUP BY customer_id
    UNION ALL SELECT 'categories', category_id, count(*), count(DISTINCT t) FROM shop_categories t GROUP BY category_id
    UNION ALL SELECT 'products', product_id, count(*), count(DISTINCT t) FROM shop_products t GROUP BY product_id
    UNION ALL SELECT 'sellers', seller_id, count(*), count(DISTINCT t) FROM shop_sellers t GROUP BY seller_id
    UNION ALL SELECT 'orders', order_id, count(*), count(DISTINCT t) FROM shop_orders t GROUP BY order_id
    UNION ALL SELECT 'payments', payment_id, count(*), count(DISTINCT t) FROM shop_payments t GROUP BY payment_id
)
SELECT * FROM per_key WHERE row_count > 1
