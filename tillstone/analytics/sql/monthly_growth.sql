WITH months AS (
    SELECT year(order_date)::INT AS year, month(order_date)::INT AS month,
        sum(quantity * price_at_purchase::DECIMAL(28, 2)) AS revenue
    FROM shop_orders
    JOIN shop_order_items USING (order_id)
    GROUP BY ALL
)
SELECT *, lag(revenue) OVER (PARTITION BY year ORDER BY month) AS prev_month_revenue,
    (revenue - prev_month_revenue)::DOUBLE / nullif(prev_month_revenue, 0)::DOUBLE * 100 AS growth_percentage
FROM months
ORDER BY year NULLS FIRST, month
