SELECT
    region_level, customer_state,
    CASE WHEN region_level = 'city' THEN customer_city END AS customer_city,
    count(*) AS order_count,
    coalesce(sum(total_order_value), 0)::DOUBLE AS revenue,
    count(review_score) AS scored_orders,
    avg(review_score) AS mean_score,
    avg((review_score <= 2)::INTEGER) AS low_share
FROM (SELECT *, unnest(['state', 'city']) AS region_level FROM typed_orders)
LEFT JOIN order_values USING (order_id)
LEFT JOIN order_scores USING (order_id)
GROUP BY 1, 2, 3
