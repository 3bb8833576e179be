WITH members AS (
    SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM members
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM members) / a.orders / b.orders AS lift
FROM counted a
JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING count(*) >= 3
