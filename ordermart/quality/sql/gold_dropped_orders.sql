SELECT
    order_id, order_status,
    order_id NOT IN (SELECT order_id FROM order_values) AS no_items,
    order_id NOT IN (SELECT order_id FROM order_payments) AS no_payments,
    order_id NOT IN (SELECT order_id FROM order_scores) AS no_reviews,
    total_order_value IS NOT NULL AND order_id NOT IN (
        SELECT order_id FROM data_order_items JOIN data_products USING (product_id)
    ) AS no_listed_product,
    coalesce(total_order_value, 0)::DOUBLE AS lost_revenue
FROM data_orders
LEFT JOIN order_values USING (order_id)
ANTI JOIN gold USING (order_id)
