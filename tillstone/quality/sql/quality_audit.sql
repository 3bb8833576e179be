WITH flags (entity, has_null, copies, out_of_range) AS (
    SELECT 'customers', list_count([UNPACK(COLUMNS(*)::VARCHAR)]) < len([UNPACK(COLUMNS(*)::VARCHAR)]),
        count(*) OVER (PARTITION BY customer_id), false
    FROM shop_customers
    UNION ALL
    SELECT 'categories', list_count([UNPACK(COLUMNS(*)::VARCHAR)]) < len([UNPACK(COLUMNS(*)::VARCHAR)]),
        count(*) OVER (PARTITION BY category_id), false
    FROM shop_categories
    UNION ALL
    SELECT 'products', list_count([UNPACK(COLUMNS(*)::VARCHAR)]) < len([UNPACK(COLUMNS(*)::VARCHAR)]),
        count(*) OVER (PARTITION BY product_id),
        price <= 0 OR stock_quantity < 0
    FROM shop_products
    UNION ALL
    SELECT 'sellers', list_count([UNPACK(COLUMNS(*)::VARCHAR)]) < len([UNPACK(COLUMNS(*)::VARCHAR)]),
        count(*) OVER (PARTITION BY seller_id),
        rating < 1 OR rating > 5 OR isnan(rating)
    FROM shop_sellers
    UNION ALL
    SELECT 'orders', list_count([UNPACK(COLUMNS(*)::VARCHAR)]) < len([UNPACK(COLUMNS(*)::VARCHAR)]),
        count(*) OVER (PARTITION BY order_id), false
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', list_count([UNPACK(COLUMNS(*)::VARCHAR)]) < len([UNPACK(COLUMNS(*)::VARCHAR)]),
        count(*) OVER (PARTITION BY order_id, product_id),
        quantity <= 0 OR price_at_purchase <= 0
    FROM shop_order_items
    UNION ALL
    SELECT 'payments', list_count([UNPACK(COLUMNS(*)::VARCHAR)]) < len([UNPACK(COLUMNS(*)::VARCHAR)]),
        count(*) OVER (PARTITION BY payment_id),
        CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]{1,16}([.][0-9]{1,2})?')
            THEN try_cast(amount AS DECIMAL(18, 2)) END < 0
    FROM shop_payments
)
SELECT entity, count(copies) AS row_count,
    count(*) FILTER (has_null) AS null_rows,
    count(*) FILTER (copies > 1) AS repeated_key_rows,
    count(*) FILTER (out_of_range) AS out_of_range_rows,
    null_rows + repeated_key_rows + out_of_range_rows = 0 AS passed
FROM unnest(['customers', 'categories', 'products', 'sellers', 'orders', 'order_items', 'payments']) entities (entity)
LEFT JOIN flags USING (entity)
GROUP BY entity
