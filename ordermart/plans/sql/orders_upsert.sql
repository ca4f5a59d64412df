WITH winners AS (
    SELECT *
    FROM distinct_updates, time_rule
    WHERE order_id IS NOT NULL AND len(list_filter(
        [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date, order_estimated_delivery_date],
        lambda text: text <> ''
            AND NOT (regexp_full_match(text, pattern) AND try_cast(text AS TIMESTAMP) IS NOT NULL)
    )) = 0
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT
    order_id, customer_id, order_status,
    try_cast(COLUMNS('^order_.*_(timestamp|at|date)$') AS TIMESTAMP),
    update_id AS last_update_id
FROM winners
WHERE change_type <> 'delete'
UNION ALL
SELECT
    order_id, customer_id, order_status,
    purchased_at, approved_at, handed_over_at, delivered_at, promised_at, NULL
FROM typed_orders ANTI JOIN winners USING (order_id)
