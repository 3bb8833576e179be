WITH changes AS (
    SELECT order_id, customer_id, order_date, order_status
    FROM shop_order_updates
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
), merged AS (
    SELECT * FROM shop_orders ANTI JOIN changes USING (order_id)
    UNION ALL
    SELECT changes.* FROM changes LEFT JOIN shop_orders USING (order_id)
)
SELECT
    (SELECT count(*) FROM shop_orders) AS rows_before,
    (SELECT count(*) FROM merged) AS rows_after,
    (SELECT count(*) FROM (SELECT 1 FROM shop_orders GROUP BY order_id HAVING count(order_id) > 1)) AS repeated_ids_before,
    (SELECT count(*) FROM (SELECT 1 FROM merged GROUP BY order_id HAVING count(order_id) > 1)) AS repeated_ids_after,
    (SELECT count(*) FROM merged WHERE order_id > (SELECT max(order_id) FROM shop_orders)) AS rows_above_old_id,
    (SELECT count(*) FROM merged WHERE order_date = (SELECT max(order_date) + 3 FROM shop_orders)) AS rows_on_load_date
