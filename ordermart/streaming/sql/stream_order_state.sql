SELECT
    order_id,
    CASE WHEN change_type <> 'delete' THEN order_status END AS order_status,
    change_type = 'delete' AS is_deleted,
    update_id AS last_update_id,
    min(changed_at) OVER w AS first_changed_at,
    changed_at AS last_changed_at,
    count(*) OVER w AS update_count
FROM distinct_updates
WHERE order_id IS NOT NULL
WINDOW w AS (PARTITION BY order_id)
QUALIFY row_number() OVER (w ORDER BY changed_at DESC, update_id DESC) = 1
