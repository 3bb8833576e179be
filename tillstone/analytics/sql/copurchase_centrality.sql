WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT a.product_id, b.product_id AS other_id, count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM members a
    JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
), nodes AS (
    SELECT product_id, count(*) AS neighbours, count(*) OVER () AS n FROM links GROUP BY product_id
), scores (iteration, product_id, n, score) AS (
    SELECT 0, product_id, n, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, other_id, n, 0.15::DOUBLE / n + 0.85 * sum(score * share)
    FROM scores
    JOIN links USING (product_id)
    WHERE iteration < 20
    GROUP BY iteration, other_id, n
)
SELECT product_id, neighbours, score
FROM scores
JOIN nodes USING (product_id)
WHERE iteration = 20
