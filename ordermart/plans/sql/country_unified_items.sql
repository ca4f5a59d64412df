SELECT
    'HOME' AS country, order_id, order_item_id, purchased_at, product_id, seller_id, category,
    customer_state, price::DOUBLE AS price, freight_value::DOUBLE AS freight_value
FROM data_order_items
JOIN typed_orders USING (order_id)
LEFT JOIN listed_products USING (product_id)
UNION ALL
SELECT
    country, order_id, order_item_id, purchased_at, product_id, seller_id, category,
    customer_state, price::DOUBLE, freight_value::DOUBLE
FROM abroad_units
