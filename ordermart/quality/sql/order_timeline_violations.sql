WITH steps(order_id, violation, step, predecessor) AS (
    SELECT order_id, 'approval_before_purchase', approved_at, purchased_at FROM typed_orders
    UNION ALL
    SELECT order_id, 'handover_before_approval', handed_over_at, approved_at FROM typed_orders
    UNION ALL
    SELECT order_id, 'delivery_before_handover', delivered_at, handed_over_at FROM typed_orders
    UNION ALL
    SELECT order_id, 'delivery_before_purchase', delivered_at, purchased_at FROM typed_orders
)
SELECT order_id, violation, (epoch_us(predecessor) - epoch_us(step)) / 1e6 AS seconds_early
FROM steps WHERE step < predecessor
UNION ALL
SELECT order_id, 'no_purchase_time', NULL FROM typed_orders WHERE purchased_at IS NULL
UNION ALL
SELECT order_id, 'delivered_without_time', NULL
FROM typed_orders WHERE order_status = 'delivered' AND delivered_at IS NULL
