SELECT payment_method, sum(
    CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]{1,16}([.][0-9]{1,2})?')
        THEN try_cast(amount AS DECIMAL(18, 2)) END) AS total_amount
FROM shop_payments
WHERE payment_status = 'Success'
GROUP BY payment_method
ORDER BY total_amount DESC NULLS LAST
