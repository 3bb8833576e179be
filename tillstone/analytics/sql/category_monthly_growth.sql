WITH months AS (
    SELECT category_name, date_trunc('month', order_date)::DATE AS month_start,
        sum(quantity * price_at_purchase::DECIMAL(28, 2)) AS revenue
    FROM shop_orders
    JOIN shop_order_items USING (order_id)
    JOIN shop_products USING (product_id)
    JOIN shop_categories USING (category_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
    (m.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0)::DOUBLE * 100 AS month_growth,
    (m.revenue - y.revenue)::DOUBLE / nullif(y.revenue, 0)::DOUBLE * 100 AS year_growth
FROM months m
LEFT JOIN months p
    ON p.category_name IS NOT DISTINCT FROM m.category_name AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months y
    ON y.category_name IS NOT DISTINCT FROM m.category_name AND y.month_start = m.month_start - INTERVAL 12 MONTH
