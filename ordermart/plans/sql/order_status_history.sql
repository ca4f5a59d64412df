WITH changes AS (
    SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS is_change
    FROM distinct_updates
    WHERE order_id IS NOT NULL
    WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, update_id)
),
numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER w AS version_no
    FROM changes
    WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, update_id)
)
SELECT
    order_id, version_no, status,
    min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER w AS valid_to,
    lead(version_no) OVER w IS NULL AS is_current,
    count(*) AS update_count
FROM numbered
GROUP BY order_id, version_no, status
WINDOW w AS (PARTITION BY order_id ORDER BY version_no)
