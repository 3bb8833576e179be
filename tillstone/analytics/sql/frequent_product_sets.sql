WITH members AS (
    SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), baskets AS (
    SELECT count(DISTINCT order_id) AS n, greatest(5, (n + 9999) // 10000) AS needed FROM members
), twos AS (
    SELECT a.order_id, [a.product_id, m.product_id] AS ids, m.product_id AS last_id
    FROM members a
    JOIN members m ON a.order_id = m.order_id AND a.product_id < m.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, m.product_id) >= (SELECT needed FROM baskets)
), threes AS (
    SELECT s.order_id, list_append(s.ids, m.product_id) AS ids, m.product_id AS last_id
    FROM twos s
    JOIN members m ON s.order_id = m.order_id AND s.last_id < m.product_id
    QUALIFY count(*) OVER (PARTITION BY s.ids, m.product_id) >= (SELECT needed FROM baskets)
), fours AS (
    SELECT s.order_id, list_append(s.ids, m.product_id) AS ids, m.product_id AS last_id
    FROM threes s
    JOIN members m ON s.order_id = m.order_id AND s.last_id < m.product_id
    QUALIFY count(*) OVER (PARTITION BY s.ids, m.product_id) >= (SELECT needed FROM baskets)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS order_count,
    count(*) / (SELECT n FROM baskets) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ids
