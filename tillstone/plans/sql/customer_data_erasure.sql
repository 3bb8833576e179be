WITH activity AS (
    SELECT customer_id, registration_date AS day FROM shop_customers
    UNION ALL
    SELECT customer_id, order_date FROM shop_orders
), judged AS (
    SELECT customer_id, (SELECT max(order_date) FROM shop_orders) - max(day) > 730 AS inactive
    FROM activity
    GROUP BY customer_id
), gold AS (
    SELECT customer_id, count(*) AS all_rows, count(name) AS named_rows
    FROM shop_customers
    JOIN shop_orders USING (customer_id)
    JOIN shop_order_items USING (order_id)
    JOIN shop_products USING (product_id)
    JOIN shop_categories USING (category_id)
    GROUP BY customer_id
)
SELECT customer_id, if(inactive, NULL, name) AS name, if(inactive, NULL, email) AS email,
    if(inactive, NULL, city) AS city, state, coalesce(inactive, false) AS erased, coalesce(all_rows, 0) AS gold_rows,
    if(inactive, 0, coalesce(named_rows, 0)) AS named_gold_rows
FROM shop_customers
LEFT JOIN judged USING (customer_id)
LEFT JOIN gold USING (customer_id)
