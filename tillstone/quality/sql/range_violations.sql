WITH payments AS (
    SELECT payment_id,
        CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]{1,16}([.][0-9]{1,2})?')
            THEN try_cast(amount AS DECIMAL(18, 2)) END AS amount
    FROM shop_payments
), violations (entity, record_id, product_id, column_name, bad_value) AS (
    SELECT 'order_items', order_id, product_id, 'quantity', quantity::DOUBLE FROM shop_order_items WHERE quantity <= 0
    UNION ALL
    SELECT 'order_items', order_id, product_id, 'price_at_purchase', price_at_purchase
    FROM shop_order_items WHERE price_at_purchase <= 0
    UNION ALL
    SELECT 'products', product_id, product_id, 'price', price FROM shop_products WHERE price <= 0
    UNION ALL
    SELECT 'products', product_id, product_id, 'stock_quantity', stock_quantity FROM shop_products WHERE stock_quantity < 0
    UNION ALL
    SELECT 'payments', payment_id, NULL, 'amount', amount FROM payments WHERE amount < 0
    UNION ALL
    SELECT 'sellers', seller_id, NULL, 'rating', rating FROM shop_sellers WHERE rating < 1 OR rating > 5 OR isnan(rating)
)
SELECT * FROM violations
