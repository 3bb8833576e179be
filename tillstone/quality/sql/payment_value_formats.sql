WITH cells (column_name, v, readable) AS (
    SELECT 'amount', amount,
        CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]{1,16}([.][0-9]{1,2})?')
            THEN try_cast(amount AS DECIMAL(18, 2)) END IS NOT NULL
    FROM shop_payments
    UNION ALL
    SELECT 'payment_date', payment_date,
        CASE WHEN regexp_full_match(trim(payment_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(payment_date AS DATE) END IS NOT NULL
    FROM shop_payments
)
SELECT column_name, regexp_replace(v, '[0-9]', '9', 'g') AS value_format, count(*) AS row_count,
    count(*) FILTER (readable) AS readable_rows, min(v) AS example
FROM cells
GROUP BY ALL
