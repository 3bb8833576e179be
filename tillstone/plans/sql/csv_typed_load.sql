WITH declared AS (
    SELECT table_name[6:] AS entity, column_name, data_type
    FROM information_schema.columns
    WHERE table_name LIKE 'shop%' AND table_name NOT IN ('shop_order_updates', 'shop_csv_lines')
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
    SELECT entity, line_id, data_type, nullif(fields[list_position(names, column_name)], '') AS cell,
        len(list_filter(names, lambda n: n = column_name)) IS NOT DISTINCT FROM 1 AS named_once,
        line_text <> '' AND len(fields) IS NOT DISTINCT FROM len(names) AS well_formed
    FROM lines
    JOIN declared USING (entity)
    LEFT JOIN headers USING (entity, file_name)
    WHERE line_no <> 1
), verdicts AS (
    SELECT entity,
        CASE WHEN NOT bool_and(named_once) THEN 'header'
            WHEN NOT bool_and(well_formed) THEN 'malformed'
            WHEN NOT bool_and(cell IS NULL OR CASE data_type
                WHEN 'VARCHAR' THEN true
                WHEN 'BIGINT' THEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL
                WHEN 'INTEGER' THEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL
                WHEN 'DOUBLE' THEN regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')
                WHEN 'DATE' THEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND try_cast(cell AS DATE) IS NOT NULL
                ELSE regexp_full_match(cell, '-?[0-9]{1,16}([.][0-9]{1,2})?') END) THEN 'type'
            ELSE 'accepted' END AS verdict
    FROM cells
    GROUP BY entity, line_id
)
SELECT entity,
    count(*) FILTER (verdict = 'accepted') AS accepted_rows,
    count(*) FILTER (verdict = 'header') AS header_rejects,
    count(*) FILTER (verdict = 'malformed') AS malformed_rejects,
    count(*) FILTER (verdict = 'type') AS type_rejects
FROM (SELECT DISTINCT entity FROM declared)
LEFT JOIN verdicts USING (entity)
GROUP BY entity
