WITH habits AS (
    SELECT customer_id, ((SELECT max(order_date) FROM shop_orders) - max(order_date))::INT AS recency_days,
        count(DISTINCT order_id) AS frequency,
        coalesce(sum(quantity * price_at_purchase::DECIMAL(28, 2)), 0) AS monetary
    FROM shop_orders
    JOIN shop_order_items USING (order_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_status = 'Delivered'
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM habits
