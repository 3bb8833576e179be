WITH changes AS (
    FROM shop_order_updates
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
), compared AS (
    SELECT order_id, count(*) AS stored_rows,
        concat_ws(',',
            CASE WHEN bool_or(o.customer_id IS DISTINCT FROM c.customer_id) THEN 'customer_id' END,
            CASE WHEN bool_or(o.order_date IS DISTINCT FROM c.order_date) THEN 'order_date' END,
            CASE WHEN bool_or(o.order_status IS DISTINCT FROM c.order_status) THEN 'order_status' END
        ) AS changed_columns
    FROM changes c
    JOIN shop_orders o USING (order_id)
    GROUP BY order_id
)
SELECT order_id, CASE WHEN changed_columns = '' THEN 'none' ELSE 'update' END AS action, stored_rows, changed_columns
FROM compared
UNION ALL
SELECT order_id, 'insert', 0, '' FROM changes ANTI JOIN shop_orders USING (order_id)
