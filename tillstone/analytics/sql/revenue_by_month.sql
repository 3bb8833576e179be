SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
    sum(quantity * price_at_purchase::DECIMAL(28, 2)) AS total_revenue
FROM shop_orders
JOIN shop_order_items USING (order_id)
GROUP BY ALL
ORDER BY order_year NULLS FIRST, order_month
