WITH customers AS (
    SELECT *, string_split(email, '@')[2] AS email_domain, registration_date AS registration_year FROM shop_customers
), products AS (
    SELECT *, 'always' AS stock_status FROM shop_products
), orders AS (
    SELECT *, 'always' AS is_completed, order_date AS order_year, order_date AS order_month FROM shop_orders
), order_items AS (
    SELECT *, (quantity * price_at_purchase::DECIMAL(28, 2))::DECIMAL(29, 2) AS line_total FROM shop_order_items
), payments AS (
    SELECT payment_id, order_id, payment_method, payment_status,
        CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]{1,16}([.][0-9]{1,2})?')
            THEN try_cast(amount AS DECIMAL(18, 2)) END AS amount,
        CASE WHEN regexp_full_match(trim(payment_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(payment_date AS DATE) END AS payment_date
    FROM shop_payments
), filled AS (
    SELECT 'silver_customers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM customers
    UNION ALL BY NAME
    SELECT 'silver_categories' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM shop_categories
    UNION ALL BY NAME
    SELECT 'silver_products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM products
    UNION ALL BY NAME
    SELECT 'silver_sellers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM shop_sellers
    UNION ALL BY NAME
    SELECT 'silver_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM orders
    UNION ALL BY NAME
    SELECT 'silver_order_items' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM order_items
    UNION ALL BY NAME
    SELECT 'silver_payments' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM payments
)
SELECT table_name, column_name, row_count - filled_count AS null_count, row_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled_count)
