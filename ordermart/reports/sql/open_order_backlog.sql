WITH counted AS (
    SELECT
        customer_state, purchased_at::DATE AS opens,
        CASE WHEN delivered_at IS NOT NULL THEN greatest(delivered_at, purchased_at)::DATE END
            AS closes
    FROM typed_orders
    WHERE purchased_at IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
),
days AS (
    SELECT unnest(generate_series(min(opens), max(opens), INTERVAL 1 DAY))::DATE AS backlog_date
    FROM counted
)
SELECT
    customer_state, backlog_date,
    count(*) FILTER (opens = backlog_date) AS opened,
    count(*) FILTER (closes = backlog_date) AS closed,
    count(*) FILTER (opens <= backlog_date AND (closes IS NULL OR closes > backlog_date))
        AS open_orders
FROM counted, days
GROUP BY ALL
