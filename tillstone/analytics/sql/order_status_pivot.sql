SELECT count(*) FILTER (order_status = 'Delivered') AS delivered_orders,
    count(*) FILTER (order_status = 'Cancelled') AS cancelled_orders,
    count(*) FILTER (order_status = 'Pending') AS pending_orders,
    count(*) FILTER (order_status = 'Out for Delivery') AS out_for_delivery_orders,
    count(*) FILTER (order_status = 'Preparing') AS preparing_orders
FROM shop_orders
