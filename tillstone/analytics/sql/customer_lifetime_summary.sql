WITH activity AS (
    SELECT customer_id, count(DISTINCT order_id) AS orders, min(order_date) AS first_order_date,
        max(order_date) AS last_order_date
    FROM shop_orders
    GROUP BY customer_id
), lines AS (
    FROM (SELECT DISTINCT customer_id, order_id FROM shop_orders)
    JOIN shop_order_items USING (order_id)
    LEFT JOIN (SELECT product_id, min(category_id) AS category_id FROM shop_products GROUP BY ALL) USING (product_id)
), spending AS (
    SELECT customer_id, sum(quantity * price_at_purchase::DECIMAL(28, 2)) AS spent FROM lines GROUP BY customer_id
), favourites AS (
    SELECT customer_id, category_id AS top_category_id
    FROM lines
    WHERE category_id IS NOT NULL
    GROUP BY customer_id, category_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category_id) = 1
)
SELECT customer_id, coalesce(orders, 0) AS order_count, first_order_date, last_order_date,
    coalesce(spent, 0) AS revenue, top_category_id
FROM (SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
LEFT JOIN activity USING (customer_id)
LEFT JOIN spending USING (customer_id)
LEFT JOIN favourites USING (customer_id)
