WITH screened AS (
    SELECT *,
        CASE WHEN order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR price_at_purchase IS NULL
                THEN 'missing_value'
            WHEN quantity <= 0 OR price_at_purchase <= 0 THEN 'not_positive'
            WHEN NOT EXISTS (FROM shop_products p WHERE p.product_id = i.product_id) THEN 'unknown_product'
            WHEN NOT EXISTS (FROM shop_orders o WHERE o.order_id = i.order_id) THEN 'unknown_order'
        END AS fault
    FROM shop_order_items i
)
SELECT order_id, product_id, quantity, price_at_purchase,
    CASE WHEN fault IS NOT NULL THEN fault
        WHEN count(DISTINCT (quantity, price_at_purchase)) OVER w > 1 THEN 'conflict'
        WHEN row_number() OVER w > 1 THEN 'repeat'
    END AS reject_reason
FROM screened
WINDOW w AS (PARTITION BY order_id, product_id, fault)
