WITH dated AS (
    SELECT order_id, customer_state, purchased_at::DATE AS purchase_date
    FROM typed_orders WHERE purchased_at IS NOT NULL
)
SELECT
    order_id, purchase_date,
    first(holiday_name ORDER BY holiday_date, holiday_name) FILTER (holiday_date >= purchase_date)
        AS next_holiday,
    min(holiday_date) FILTER (holiday_date >= purchase_date) AS next_holiday_date,
    next_holiday_date - purchase_date AS days_until,
    purchase_date - max(holiday_date) FILTER (holiday_date < purchase_date) AS days_since
FROM dated
LEFT JOIN holiday_calendar ON holiday_state IS NULL OR holiday_state = customer_state
GROUP BY order_id, purchase_date
