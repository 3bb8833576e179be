SELECT max(order_date) AS latest_order_date, max(order_id) AS max_order_id, count(*) AS order_rows,
    count(*) FILTER (order_date = (SELECT max(order_date) FROM shop_orders)) AS rows_on_latest_date
FROM shop_orders
