WITH lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        ) END AS fields
    FROM shop_csv_lines
), kinds AS (
    SELECT l.entity, l.file_name,
        CASE WHEN l.line_no = 1 THEN NULL
            WHEN l.line_text = '' THEN 'blank'
            WHEN l.line_text = h.line_text THEN 'header'
            WHEN h.fields IS NULL OR l.fields IS NULL OR len(h.fields) <> len(l.fields) THEN 'malformed'
            ELSE 'loaded' END AS kind
    FROM lines l
    LEFT JOIN (FROM lines WHERE line_no = 1) h USING (entity, file_name)
)
SELECT entity, file_name, count(kind) AS data_lines,
    count(*) FILTER (kind = 'blank') AS blank_lines,
    count(*) FILTER (kind = 'header') AS header_repeats,
    count(*) FILTER (kind = 'malformed') AS malformed_lines,
    count(*) FILTER (kind = 'loaded') AS loaded_rows
FROM kinds
GROUP BY ALL
