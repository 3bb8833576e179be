WITH declared AS (
    SELECT table_name[6:] AS entity, column_name, data_type, ordinal_position,
        ordinal_position <= if(table_name = 'shop_order_items', 2, 1) AS in_key
    FROM information_schema.columns
    WHERE table_name LIKE 'shop%' AND table_name NOT IN ('shop_order_updates', 'shop_csv_lines')
), stored (entity, key) AS (
    SELECT 'customers', [customer_id] FROM shop_customers
    UNION ALL SELECT 'categories', [category_id] FROM shop_categories
    UNION ALL SELECT 'products', [product_id] FROM shop_products
    UNION ALL SELECT 'sellers', [seller_id] FROM shop_sellers
    UNION ALL SELECT 'orders', [order_id] FROM shop_orders
    UNION ALL SELECT 'order_items', [order_id, product_id] FROM shop_order_items
    UNION ALL SELECT 'payments', [payment_id] FROM shop_payments
), lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: trim(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, ' ')
        ) END AS fields
    FROM shop_csv_lines
), headers AS (
    SELECT entity, file_name, list_transform(fields, lambda f: lower(f)) AS names FROM lines WHERE line_no = 1
), cells AS (
    SELECT entity, line_id, data_type, ordinal_position, in_key,
        nullif(fields[list_position(names, column_name)], '') AS cell,
        coalesce(len(list_filter(names, lambda n: n = column_name)) = 1 AND len(fields) = len(names), false) AS aligned
    FROM lines
    JOIN declared USING (entity)
    LEFT JOIN headers USING (entity, file_name)
    WHERE line_no <> 1
), verdicts AS (
    SELECT entity, list(try_cast(cell AS BIGINT) ORDER BY ordinal_position) FILTER (in_key) AS key,
        bool_and(aligned AND CASE WHEN cell IS NULL THEN NOT in_key
            WHEN data_type = 'VARCHAR' THEN true
            WHEN data_type = 'BIGINT' THEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL
            WHEN data_type = 'INTEGER' THEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL
            WHEN data_type = 'DOUBLE' THEN regexp_full_match(cell, '-?[0-9]+([.][0-9]{1,2})?')
            WHEN data_type = 'DATE' THEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND try_cast(cell AS DATE) IS NOT NULL
            ELSE regexp_full_match(cell, '-?0*[0-9]{1,16}([.][0-9]{1,2})?') END) AS accepted
    FROM cells
    GROUP BY entity, line_id
), keys AS (
    SELECT DISTINCT entity, key, EXISTS (FROM stored s WHERE s.entity = v.entity AND s.key = v.key) AS known
    FROM verdicts v
    WHERE accepted
)
SELECT entity,
    (SELECT count(*) FROM verdicts v WHERE v.entity = e.entity AND NOT accepted) AS rejected_lines,
    (SELECT count(*) FROM keys k WHERE k.entity = e.entity AND known) AS updated_keys,
    (SELECT count(*) FROM keys k WHERE k.entity = e.entity AND NOT known) AS inserted_keys,
    (SELECT count(*) FROM stored s WHERE s.entity = e.entity)
        + (SELECT count(*) FROM keys k WHERE k.entity = e.entity AND NOT known) AS row_count
FROM (SELECT DISTINCT entity FROM declared) e
