WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM shop_orders
), counts AS (
    SELECT d.order_date, count(o.order_date) AS order_count
    FROM days d
    LEFT JOIN shop_orders o ON o.order_date = d.order_date
    GROUP BY d.order_date
), earlier AS (
    SELECT c.order_date, c.order_count, e.order_count AS earlier_count
    FROM counts c
    JOIN counts e ON dayofweek(e.order_date) = dayofweek(c.order_date) AND e.order_date < c.order_date
    WHERE e.order_count > 0
    QUALIFY row_number() OVER (PARTITION BY c.order_date ORDER BY e.order_date DESC) <= 4
), compared AS (
    SELECT order_date, order_count, median(earlier_count) AS usual_count FROM earlier GROUP BY order_date, order_count
)
SELECT *, CASE WHEN order_count = 0 THEN 'missing' WHEN order_count < usual_count THEN 'low' ELSE 'high' END AS alert
FROM compared
WHERE order_count NOT BETWEEN usual_count / 2 AND usual_count * 2
    AND abs(order_count - usual_count) > 3 * sqrt(greatest(order_count, usual_count))
