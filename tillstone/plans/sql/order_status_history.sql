WITH starts AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM shop_order_updates WHERE order_id IS NOT NULL)
    WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, update_id)
    QUALIFY row_number() OVER w = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER w
)
SELECT order_id, (row_number() OVER w)::INT AS version_no, order_status, changed_at AS valid_from,
    lead(changed_at) OVER w AS valid_to, lead(changed_at) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, update_id)
