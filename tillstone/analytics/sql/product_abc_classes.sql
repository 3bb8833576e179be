WITH earning AS (
    SELECT product_id, sum(quantity * price_at_purchase::DECIMAL(28, 2)) AS revenue
    FROM shop_order_items
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING revenue > 0
), running AS (
    SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS so_far, sum(revenue) OVER () AS total
    FROM earning
)
SELECT product_id, revenue, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN (so_far - revenue) * 100 < total * 80 THEN 'A' WHEN (so_far - revenue) * 100 < total * 95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM running
