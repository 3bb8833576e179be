SELECT batch_no, order_id, count(*) AS source_rows,
    count(DISTINCT (customer_id, order_date, order_status)) AS versions,
    EXISTS (FROM shop_orders o WHERE o.order_id = u.order_id)
        OR EXISTS (FROM shop_order_updates e WHERE e.order_id = u.order_id AND e.batch_no < u.batch_no) AS matches_target
FROM shop_order_updates u
WHERE order_id IS NOT NULL
GROUP BY batch_no, order_id
HAVING count(*) > 1
