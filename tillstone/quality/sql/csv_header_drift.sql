WITH lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        ) END AS fields
    FROM shop_csv_lines
), headers AS (
    SELECT entity, file_name,
        list_transform(
            fields, lambda f: translate(trim(f, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        ) AS names
    FROM lines
    WHERE line_no = 1
), entities (entity, declared) AS (
    VALUES ('customers', ['customer_id', 'name', 'email', 'city', 'state', 'registration_date']),
        ('categories', ['category_id', 'category_name']),
        ('products', ['product_id', 'product_name', 'category_id', 'seller_id', 'price', 'stock_quantity']),
        ('sellers', ['seller_id', 'seller_name', 'city', 'rating', 'joining_date']),
        ('orders', ['order_id', 'customer_id', 'order_date', 'order_status']),
        ('order_items', ['order_id', 'product_id', 'quantity', 'price_at_purchase']),
        ('payments', ['payment_id', 'order_id', 'payment_method', 'amount', 'payment_status', 'payment_date'])
)
SELECT entity, file_name,
    CASE WHEN names IS NULL THEN 'unreadable'
        WHEN names = declared THEN 'match'
        WHEN list_sort(names) = list_sort(declared) THEN 'reordered'
        ELSE 'changed' END AS verdict,
    CASE WHEN names IS NOT NULL
        THEN coalesce(array_to_string(list_filter(declared, lambda n: NOT list_contains(names, n)), ','), '')
    END AS missing_columns,
    CASE WHEN names IS NOT NULL
        THEN coalesce(array_to_string(list_filter(names, lambda n: NOT list_contains(declared, n)), ','), '')
    END AS extra_columns
FROM (SELECT DISTINCT entity, file_name FROM lines)
JOIN entities USING (entity)
LEFT JOIN headers USING (entity, file_name)
