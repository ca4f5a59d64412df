WITH ratings AS (
    SELECT product_id, review_score, time AS answered_at
    FROM data_order_reviews
    JOIN readable ON text = review_answer_timestamp
    JOIN baskets USING (order_id)
    WHERE review_score IS NOT NULL
)
SELECT
    w.product_id, week_start,
    count(review_score) AS review_count,
    avg(review_score) AS mean_score,
    max(answered_at) AS last_answered_at
FROM selling_weeks w
LEFT JOIN ratings r ON r.product_id = w.product_id AND answered_at < week_start
GROUP BY ALL
