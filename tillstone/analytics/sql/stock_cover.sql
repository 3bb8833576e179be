WITH selling AS (
    SELECT product_id, sum(quantity)::BIGINT AS units_30d
    FROM shop_order_items
    WHERE order_id IN (
        SELECT order_id
        FROM shop_orders
        WHERE order_date >= (SELECT max(order_date) - 29 FROM shop_orders) AND order_status IS DISTINCT FROM 'Cancelled'
    )
    GROUP BY product_id
    HAVING units_30d > 0
)
SELECT product_id, stock_quantity, units_30d,
    CASE WHEN stock_quantity <= 0 THEN 0 ELSE stock_quantity::DOUBLE * 30 / units_30d END AS days_of_cover
FROM (SELECT product_id, max(stock_quantity) AS stock_quantity FROM shop_products GROUP BY product_id)
JOIN selling USING (product_id)
