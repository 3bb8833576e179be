WITH totals AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, product_id,
        sum(quantity * price_at_purchase::DECIMAL(28, 2)) AS revenue
    FROM shop_orders
    JOIN shop_order_items USING (order_id)
    WHERE order_date IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, (row_number() OVER (PARTITION BY month_start ORDER BY revenue DESC, product_id))::INT AS place,
    product_id, revenue
FROM totals
WHERE revenue IS NOT NULL
QUALIFY place <= 20
