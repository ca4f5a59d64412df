WITH scores AS (
    SELECT seller_id, avg(review_score) AS mean_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM data_order_items)
    JOIN order_scores USING (order_id)
    GROUP BY seller_id
)
SELECT
    seller_id, seller_state,
    count(*) AS units,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price), 0)::DOUBLE AS revenue,
    coalesce(sum(freight_value), 0)::DOUBLE AS freight,
    count(handed_over_at > time) AS timed_units,
    avg((handed_over_at > time)::INTEGER) AS late_handover_share,
    mean_review_score
FROM data_order_items
LEFT JOIN readable ON text = shipping_limit_date
LEFT JOIN typed_orders USING (order_id)
LEFT JOIN data_sellers USING (seller_id)
LEFT JOIN scores USING (seller_id)
WHERE seller_id IS NOT NULL
GROUP BY ALL
