WITH gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM shop_orders)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT customer_id, count(gap) AS gap_count, median(gap::DOUBLE) AS median_gap_days, max(gap)::INT AS max_gap_days,
    (SELECT max(order_date) FROM shop_orders) - max(order_date) > max(gap) AS is_lapsed
FROM gaps
GROUP BY customer_id
HAVING count(gap) > 0
