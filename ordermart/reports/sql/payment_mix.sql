SELECT
    month_start, payment_type,
    count(*) AS payment_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(payment_value), 0)::DOUBLE AS paid,
    paid / nullif(sum(sum(payment_value)) OVER (PARTITION BY month_start), 0)::DOUBLE AS paid_share,
    avg(payment_installments) AS mean_installments
FROM data_order_payments
JOIN (SELECT order_id, date_trunc('month', purchased_at)::DATE AS month_start FROM typed_orders)
    USING (order_id)
WHERE month_start IS NOT NULL
GROUP BY month_start, payment_type
