WITH RECURSIVE accounts AS (
    SELECT customer_id,
        translate(trim(COLUMNS(['email', 'name', 'city']), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM shop_customers
    WHERE customer_id IS NOT NULL
), links (customer_id, other_id) AS (
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (email) WHERE contains(email, '@')
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (name, city) WHERE name <> '' AND city <> ''
), reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT reach.customer_id, other_id FROM reach JOIN links ON links.customer_id = reached
)
SELECT customer_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size
FROM reach
GROUP BY customer_id
