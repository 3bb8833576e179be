SELECT (3 - grouping(order_year) - grouping(category_name) - grouping(state))::INT AS depth,
    order_year, category_name, state, count(DISTINCT order_id) AS order_count,
    sum(quantity * price_at_purchase::DECIMAL(28, 2)) AS revenue
FROM shop_customers
JOIN (SELECT *, year(order_date)::INT AS order_year FROM shop_orders) USING (customer_id)
JOIN shop_order_items USING (order_id)
JOIN shop_products USING (product_id)
JOIN shop_categories USING (category_id)
GROUP BY ROLLUP (order_year, category_name, state)
HAVING count(*) > 0
