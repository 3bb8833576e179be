WITH listings AS (
    SELECT seller_id, product_id, bool_or(stock_quantity > 0) AS in_stock
    FROM shop_products
    WHERE product_id IS NOT NULL
    GROUP BY ALL
), ranges AS (
    SELECT seller_id, count(*) AS products, count(*) FILTER (in_stock) AS in_stock FROM listings GROUP BY seller_id
), trade AS (
    SELECT seller_id, count(DISTINCT order_id) AS orders,
        count(DISTINCT order_id) FILTER (order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'Cancelled'))
            AS cancelled,
        sum(quantity * price_at_purchase::DECIMAL(28, 2))
            FILTER (order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'Delivered')) AS revenue
    FROM listings
    JOIN shop_order_items USING (product_id)
    WHERE order_id IN (SELECT order_id FROM shop_orders)
    GROUP BY seller_id
)
SELECT seller_id, coalesce(products, 0) AS product_count, coalesce(in_stock, 0) AS in_stock_count,
    coalesce(orders, 0) AS order_count, cancelled / orders * 100 AS cancellation_rate,
    coalesce(revenue, 0) AS delivered_revenue
FROM (SELECT DISTINCT seller_id FROM shop_sellers WHERE seller_id IS NOT NULL)
LEFT JOIN ranges USING (seller_id)
LEFT JOIN trade USING (seller_id)
