WITH RECURSIVE links(origin, target) AS (
    SELECT unnest([product_a, product_b]), unnest([product_b, product_a])
    FROM product_pairs
    WHERE 20 * both_orders >= greatest(orders_a, orders_b)
),
reachable(product_id, other) AS (
    SELECT product_id, product_id FROM product_orders
    UNION
    SELECT product_id, target FROM reachable JOIN links ON origin = other
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY product_id
