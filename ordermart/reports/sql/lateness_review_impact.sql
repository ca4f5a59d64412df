SELECT
    delivered_at::DATE - promised_at::DATE AS days_late,
    count(*) AS order_count,
    count(review_score) AS scored_orders,
    avg(review_score) AS mean_score,
    avg((review_score <= 2)::INTEGER) AS low_share
FROM typed_orders LEFT JOIN order_scores USING (order_id)
WHERE delivered_at IS NOT NULL AND promised_at IS NOT NULL
GROUP BY ALL
