WITH amounts AS (
    SELECT
        *,
        coalesce(total_order_value + total_freight_value, 0) AS due,
        coalesce(total_payment, 0) AS received
    FROM data_orders
    LEFT JOIN order_values USING (order_id)
    LEFT JOIN order_payments USING (order_id)
)
SELECT
    order_id, order_status, due::DOUBLE AS billed, received::DOUBLE AS paid,
    (received - due)::DOUBLE AS difference,
    CASE
        WHEN total_order_value IS NULL THEN 'no_items'
        WHEN total_payment IS NULL THEN 'no_payments'
        WHEN received > due THEN 'overpaid'
        ELSE 'underpaid'
    END AS finding
FROM amounts
WHERE received <> due
