WITH arrivals AS (
    SELECT order_id, count(*) AS reviews, count(*) FILTER (time < TIMESTAMP '2018-08-01') AS early
    FROM data_order_reviews LEFT JOIN readable ON text = review_answer_timestamp
    GROUP BY order_id
)
SELECT
    order_id,
    nullif(english_category_name, '') AS english_category_name,
    count(*) AS row_count,
    coalesce(sum(price), 0)::DOUBLE AS price_total,
    review_score,
    CASE early WHEN 0 THEN 'inserted' WHEN reviews THEN 'kept' ELSE 'updated' END AS outcome
FROM gold JOIN arrivals USING (order_id)
GROUP BY ALL
