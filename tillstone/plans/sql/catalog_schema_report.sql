WITH delivered AS (
    SELECT table_name[6:] AS entity, column_name,
        CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
    WHERE table_name LIKE 'shop%' AND table_name NOT IN ('shop_order_updates', 'shop_csv_lines')
), refined (entity, column_name, data_type) AS (
    VALUES ('customers', 'email_domain', 'string'), ('customers', 'registration_year', 'int'),
        ('orders', 'is_completed', 'int'), ('orders', 'order_year', 'int'), ('orders', 'order_month', 'int'),
        ('order_items', 'line_total', 'decimal(29,2)'), ('products', 'stock_status', 'string'),
        ('payments', 'payment_id', 'string'), ('payments', 'amount', 'decimal(18,2)'),
        ('payments', 'payment_date', 'date')
)
SELECT 'silver_' || entity AS table_name, column_name, coalesce(refined.data_type, delivered.data_type) AS data_type
FROM delivered
FULL JOIN refined USING (entity, column_name)
