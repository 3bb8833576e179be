WITH inserts AS (
    SELECT min(batch_no) AS batch_no
    FROM shop_order_updates u
    WHERE order_id IS NOT NULL AND NOT EXISTS (FROM shop_orders o WHERE o.order_id = u.order_id)
    GROUP BY order_id
), batches AS (
    SELECT batch_no, count(*) AS received_rows, count(*) - count(order_id) AS refused_rows,
        count(DISTINCT order_id) AS orders
    FROM shop_order_updates
    GROUP BY batch_no
)
SELECT batch_no, received_rows, refused_rows,
    (SELECT count(*) FROM inserts i WHERE i.batch_no = b.batch_no) AS inserted_orders,
    orders - (SELECT count(*) FROM inserts i WHERE i.batch_no = b.batch_no) AS updated_orders,
    (SELECT count(*) FROM shop_orders) + (SELECT count(*) FROM inserts i WHERE i.batch_no <= b.batch_no) AS target_rows
FROM batches b
