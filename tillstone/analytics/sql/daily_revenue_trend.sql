WITH sales AS (
    SELECT order_date, sum(quantity * price_at_purchase::DECIMAL(28, 2)) AS revenue
    FROM shop_orders
    JOIN shop_order_items USING (order_id)
    WHERE order_date IS NOT NULL
    GROUP BY order_date
), series AS (
    SELECT order_date, coalesce(revenue, 0) AS revenue
    FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM sales)
    LEFT JOIN sales USING (order_date)
)
SELECT order_date, revenue,
    sum(revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS revenue_7d,
    sum(revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date) AS revenue_ytd
FROM series
