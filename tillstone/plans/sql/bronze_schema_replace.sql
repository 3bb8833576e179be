WITH lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        ) END AS fields
    FROM shop_csv_lines
), headers AS (
    SELECT entity, file_name, line_text AS header_text,
        list_transform(
            fields, lambda f: translate(trim(f, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        ) AS names
    FROM lines
    WHERE line_no = 1 AND entity = 'orders'
), usable AS (
    FROM headers
    WHERE list_unique(names) = len(names)
        AND list_bool_and(list_transform(names, lambda n: regexp_full_match(n, '[a-z][a-z0-9_]*')))
), loaded AS (
    FROM lines JOIN usable USING (entity, file_name)
    WHERE line_text NOT IN ('', header_text) AND len(fields) = len(names)
), cells AS (
    SELECT unnest(names) AS column_name, unnest(fields) AS v FROM loaded
    UNION ALL SELECT unnest(names), '' FROM usable
)
SELECT column_name, (SELECT count(*) FROM loaded) AS row_count, count(nullif(v, '')) AS filled_count
FROM cells
GROUP BY column_name
