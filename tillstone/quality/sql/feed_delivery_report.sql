WITH newest AS (
    FROM shop_order_updates
    QUALIFY row_number() OVER (PARTITION BY batch_no, order_id ORDER BY changed_at DESC, update_id DESC) = 1
), stale AS (
    SELECT n.batch_no, count(DISTINCT n.order_id) AS orders
    FROM newest n
    JOIN newest e ON e.order_id = n.order_id AND e.batch_no < n.batch_no
    WHERE (e.changed_at, e.update_id) > (n.changed_at, n.update_id)
    GROUP BY n.batch_no
)
SELECT batch_no, count(*) AS received_rows, count(*) - count(DISTINCT update_id) AS redelivered_rows,
    count(DISTINCT order_id) AS orders, coalesce(min(stale.orders), 0) AS stale_orders
FROM shop_order_updates
LEFT JOIN stale USING (batch_no)
GROUP BY batch_no
