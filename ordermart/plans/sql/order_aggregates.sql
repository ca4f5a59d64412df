SELECT order_id, review_score, COLUMNS('^total_')::DOUBLE, number_of_items_ordered
FROM order_scores
FULL JOIN order_payments USING (order_id)
FULL JOIN order_values USING (order_id)
