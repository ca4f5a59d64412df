SELECT
    order_id,
    min(changed_at) FILTER (change_type <> 'delete' AND order_status = 'approved') AS approved_at,
    approved_at + INTERVAL 72 HOUR AS due_at,
    min(changed_at) FILTER (
        change_type = 'delete' OR order_status IN ('shipped', 'delivered', 'canceled', 'unavailable')
    ) AS resolved_at
FROM order_updates
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING due_at < (SELECT max(changed_at) FROM order_updates)
    AND (resolved_at IS NULL OR resolved_at > due_at)
