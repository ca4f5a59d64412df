SELECT
    order_id, order_item_id, product_id, seller_id, order_status, purchased_at, week_start,
    price::DOUBLE AS price,
    freight_value::DOUBLE AS freight_value,
    total_payment::DOUBLE * (coalesce(price, 0) + coalesce(freight_value, 0))::DOUBLE
        / nullif(total_order_value + total_freight_value, 0)::DOUBLE AS allocated_payment,
    review_score, customer_state, seller_state, category
FROM sales
JOIN order_values USING (order_id)
LEFT JOIN order_payments USING (order_id)
LEFT JOIN order_scores USING (order_id)
LEFT JOIN data_sellers USING (seller_id)
