WITH lines AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month_start,
        quantity * price_at_purchase::DECIMAL(28, 2) AS total,
        date_trunc('month', order_date) = date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS is_new
    FROM shop_orders
    JOIN shop_order_items USING (order_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT month_start,
    count(DISTINCT customer_id) FILTER (is_new) AS new_customers,
    count(DISTINCT customer_id) FILTER (NOT is_new) AS returning_customers,
    coalesce(sum(total) FILTER (is_new), 0) AS new_revenue,
    coalesce(sum(total) FILTER (NOT is_new), 0) AS returning_revenue
FROM lines
GROUP BY month_start
