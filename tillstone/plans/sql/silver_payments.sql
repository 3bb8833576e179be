SELECT payment_id::VARCHAR AS payment_id, order_id, payment_method,
    CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]{1,16}([.][0-9]{1,2})?')
        THEN try_cast(amount AS DECIMAL(18, 2)) END AS amount,
    payment_status,
    CASE WHEN regexp_full_match(trim(payment_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_cast(payment_date AS DATE) END AS payment_date
FROM shop_payments
