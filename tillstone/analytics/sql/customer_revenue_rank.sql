SELECT customer_id, name, sum(quantity * price_at_purchase::DECIMAL(28, 2)) AS total_revenue,
    rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS rank
FROM shop_customers
JOIN shop_orders USING (customer_id)
JOIN shop_order_items USING (order_id)
GROUP BY customer_id, name
ORDER BY rank
