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
), starts AS (
    FROM states
    WINDOW w AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, update_id)
    QUALIFY row_number() OVER w = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER w
), steps AS (
    SELECT order_status AS from_status, lead(order_status) OVER w AS to_status, lead(changed_at) OVER w AS left_at,
        (epoch_us(lead(changed_at) OVER w) - epoch_us(changed_at)) / 3600e6 AS hours
    FROM starts
    WINDOW w AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, update_id)
)
SELECT from_status, to_status, count(*) AS transitions, avg(hours) AS avg_hours, max(hours) AS max_hours
FROM steps
WHERE left_at IS NOT NULL
GROUP BY from_status, to_status
