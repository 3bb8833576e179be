WITH changes AS (
    SELECT order_id, customer_id, order_date, order_status
    FROM shop_order_updates
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
), merged AS (
    SELECT * FROM shop_orders ANTI JOIN changes USING (order_id)
    UNION ALL
    SELECT changes.* FROM changes LEFT JOIN shop_orders USING (order_id)
), facts AS (
    SELECT order_date, 'before' AS fact FROM shop_orders
    UNION ALL SELECT order_date, 'after' FROM merged
    UNION ALL SELECT order_date, 'touched' FROM changes
    UNION ALL SELECT order_date, 'touched' FROM shop_orders SEMI JOIN changes USING (order_id)
)
SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
    count(*) FILTER (fact = 'before') AS rows_before,
    count(*) FILTER (fact = 'after') AS rows_after,
    bool_or(fact = 'touched') AS rewritten
FROM facts
GROUP BY ALL
