WITH known (column_name, statuses) AS (
    VALUES ('order_status', ['Pending', 'Preparing', 'Out for Delivery', 'Delivered', 'Cancelled', 'Returned']),
        ('payment_status', ['Success', 'Declined', 'Repaid', 'Awaiting'])
), seen AS (
    SELECT 'order_status' AS column_name, order_status AS column_value FROM shop_orders
    UNION ALL
    SELECT 'payment_status', payment_status FROM shop_payments
)
SELECT column_name, column_value, count(*) AS row_count,
    min(list_filter(statuses, lambda s: levenshtein(lower(s), lower(trim(column_value))) <= 1)[1]) AS meant
FROM seen
JOIN known USING (column_name)
WHERE NOT list_contains(statuses, column_value)
GROUP BY column_name, column_value
