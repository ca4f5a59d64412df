WITH shipments AS (
    SELECT DISTINCT
        order_id, seller_state, customer_state,
        (epoch_us(delivered_at) - epoch_us(purchased_at)) / 86400e6 AS days,
        delivered_at::DATE > promised_at::DATE AS is_late
    FROM typed_orders
    JOIN data_order_items USING (order_id)
    LEFT JOIN data_sellers USING (seller_id)
    WHERE delivered_at >= purchased_at
)
SELECT
    seller_state, customer_state,
    count(*) AS order_count,
    avg(days) AS mean_days,
    quantile_cont(days, 0.5) AS median_days,
    quantile_cont(days, 0.9) AS p90_days,
    avg(is_late::INTEGER) AS late_share
FROM shipments
GROUP BY ALL
