SELECT
    order_id, customer_id, order_status,
    purchased_at AS order_purchase_timestamp, approved_at AS order_approved_at,
    order_item_id, product_id, seller_id, COLUMNS('^price$|_value$|^total_')::DOUBLE,
    number_of_items_ordered, review_score
FROM typed_orders
JOIN data_order_items USING (order_id)
JOIN data_order_payments USING (order_id)
JOIN order_payments USING (order_id)
JOIN order_values USING (order_id)
JOIN order_scores USING (order_id)
