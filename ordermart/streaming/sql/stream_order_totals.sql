SELECT order_id, COLUMNS('^total_')::DOUBLE, number_of_items_ordered, review_score
FROM order_payments
JOIN order_values USING (order_id)
JOIN order_scores USING (order_id)
