WITH stored AS (
    SELECT order_id, order_status
    FROM shop_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY list_position(['Pending', 'Preparing', 'Out for Delivery', 'Delivered', 'Cancelled', 'Returned'],
            order_status) DESC NULLS LAST, order_status DESC NULLS LAST
    ) = 1
), states AS (
    SELECT DISTINCT order_id, order_status, changed_at, update_id FROM shop_order_updates WHERE order_id IS NOT NULL
    UNION ALL BY NAME
    FROM stored
), stays AS (
    SELECT order_status, changed_at::DATE AS since,
        lead(changed_at::DATE) OVER (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, update_id) AS replaced_on
    FROM states
), days AS (
    SELECT unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM shop_order_updates
), grid AS (
    SELECT day, unnest(['Pending', 'Preparing', 'Out for Delivery']) AS order_status FROM days
)
SELECT day, order_status, (
    SELECT count(*)
    FROM stays
    WHERE stays.order_status = grid.order_status AND coalesce(since <= day, true) AND coalesce(replaced_on > day, true)
) AS order_count
FROM grid
