SELECT count(*) AS total_orders, count(*) FILTER (order_status = 'Cancelled') AS cancelled_orders,
    cancelled_orders / nullif(total_orders, 0) * 100 AS cancellation_rate
FROM shop_orders
