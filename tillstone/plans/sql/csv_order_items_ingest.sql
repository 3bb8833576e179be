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
), texts AS (
    SELECT line_id, line_text, fields, names,
        nullif(trim(fields[list_position(names, 'order_id')], ' '), '') AS o,
        nullif(trim(fields[list_position(names, 'product_id')], ' '), '') AS p,
        nullif(trim(fields[list_position(names, 'quantity')], ' '), '') AS q,
        nullif(trim(fields[list_position(names, 'price_at_purchase')], ' '), '') AS price
    FROM lines
    LEFT JOIN headers USING (entity, file_name)
    WHERE entity = 'order_items' AND line_no <> 1
), judged AS (
    SELECT *,
        CASE WHEN names IS NULL
                OR len(list_filter(names, lambda n: n = 'order_id')) <> 1
                OR len(list_filter(names, lambda n: n = 'product_id')) <> 1
                OR len(list_filter(names, lambda n: n = 'quantity')) <> 1
                OR len(list_filter(names, lambda n: n = 'price_at_purchase')) <> 1 THEN 'header'
            WHEN line_text = '' OR fields IS NULL OR len(fields) <> len(names) THEN 'malformed'
            WHEN (o IS NOT NULL AND (NOT regexp_full_match(o, '-?[0-9]+') OR try_cast(o AS BIGINT) IS NULL))
                OR (p IS NOT NULL AND (NOT regexp_full_match(p, '-?[0-9]+') OR try_cast(p AS BIGINT) IS NULL))
                OR (q IS NOT NULL AND (NOT regexp_full_match(q, '-?[0-9]+') OR try_cast(q AS INT) IS NULL))
                OR NOT regexp_full_match(price, '-?[0-9]{1,16}([.][0-9]{1,2})?') THEN 'type'
        END AS reject_reason
    FROM texts
)
SELECT line_id,
    CASE WHEN reject_reason IS NULL THEN try_cast(o AS BIGINT) END AS order_id,
    CASE WHEN reject_reason IS NULL THEN try_cast(p AS BIGINT) END AS product_id,
    CASE WHEN reject_reason IS NULL THEN try_cast(q AS INT) END AS quantity,
    CASE WHEN reject_reason IS NULL THEN try_cast(price AS DECIMAL(18, 2)) END AS price_at_purchase,
    reject_reason
FROM judged
