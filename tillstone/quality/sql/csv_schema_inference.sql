WITH lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        ) END AS fields
    FROM shop_csv_lines
), header_fields AS (
    SELECT entity, file_name, line_text, len(fields) AS width,
        generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS column_name
    FROM lines
    WHERE line_no = 1
), cells AS (
    SELECT h.entity, h.file_name, column_no, column_name, nullif(l.fields[column_no], '') AS v
    FROM header_fields h
    LEFT JOIN lines l
        ON l.entity = h.entity AND l.file_name = h.file_name AND l.line_text <> h.line_text AND len(l.fields) = width
)
SELECT entity, file_name, column_no, column_name, count(v) AS value_count,
    CASE WHEN count(v) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(v, '-?[0-9]+')) AND count(try_cast(v AS INT)) = count(v) THEN 'int'
        WHEN bool_and(regexp_full_match(v, '-?[0-9]+')) AND count(try_cast(v AS BIGINT)) = count(v) THEN 'bigint'
        WHEN bool_and(regexp_full_match(v, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
        WHEN bool_and(regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AND count(try_cast(v AS DATE)) = count(v)
            THEN 'date'
        ELSE 'string' END AS inferred_type
FROM cells
GROUP BY entity, file_name, column_no, column_name
