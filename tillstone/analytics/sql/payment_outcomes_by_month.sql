WITH payments AS (
    SELECT payment_method, payment_status,
        CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]{1,16}([.][0-9]{1,2})?')
            THEN try_cast(amount AS DECIMAL(18, 2)) END AS amount,
        CASE WHEN regexp_full_match(trim(payment_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(payment_date AS DATE) END AS payment_date
    FROM shop_payments
)
SELECT date_trunc('month', payment_date)::DATE AS payment_month, payment_method, count(*) AS attempts,
    count(*) FILTER (payment_status = 'Declined') AS failures,
    failures / attempts * 100 AS failure_rate,
    coalesce(sum(amount) FILTER (payment_status = 'Success'), 0) AS collected,
    coalesce(sum(amount) FILTER (payment_status = 'Repaid'), 0) AS refunded
FROM payments
GROUP BY payment_month, payment_method
