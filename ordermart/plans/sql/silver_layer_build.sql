WITH silver_rows(table_name, names, cells, city) AS (
    SELECT
        'data_orders',
        ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at'],
        [order_id, customer_id, order_status, purchased_at::VARCHAR, approved_at::VARCHAR],
        NULL
    FROM typed_orders
    UNION ALL SELECT
        'data_order_items',
        ['order_id', 'order_item_id', 'product_id', 'seller_id', 'price', 'freight_value'],
        [order_id, order_item_id::VARCHAR, product_id, seller_id, price::VARCHAR,
            freight_value::VARCHAR],
        NULL
    FROM data_order_items
    UNION ALL SELECT
        'data_order_payments', ['order_id', 'payment_value'], [order_id, payment_value::VARCHAR], NULL
    FROM data_order_payments
    UNION ALL SELECT
        'data_order_reviews',
        ['review_id', 'order_id', 'review_score', 'review_creation_date'],
        [review_id, order_id, review_score::VARCHAR, time::VARCHAR],
        NULL
    FROM data_order_reviews LEFT JOIN readable ON text = review_creation_date
    UNION ALL SELECT
        'data_customers',
        ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city',
            'customer_state'],
        [customer_id, customer_unique_id, customer_zip_code_prefix::VARCHAR, title, customer_state],
        city
    FROM data_customers LEFT JOIN city_titles ON city = customer_city
    UNION ALL SELECT
        'data_sellers',
        ['seller_id', 'seller_zip_code_prefix', 'seller_city', 'seller_state'],
        [seller_id, seller_zip_code_prefix::VARCHAR, title, seller_state],
        city
    FROM data_sellers LEFT JOIN city_titles ON city = seller_city
    UNION ALL SELECT
        'data_products',
        ['product_id', 'product_category_name', 'product_photos_qty', 'product_weight_g',
            'product_length_cm', 'product_height_cm', 'product_width_cm'],
        [product_id, product_category_name, product_photos_qty::VARCHAR, product_weight_g::VARCHAR,
            product_length_cm::VARCHAR, product_height_cm::VARCHAR, product_width_cm::VARCHAR],
        NULL
    FROM data_products
    UNION ALL SELECT
        'data_product_category_name_translation',
        ['product_category_name', 'product_category_name_english'],
        [product_category_name, product_category_name_english],
        NULL
    FROM data_product_category_name_translation
)
SELECT
    table_name, column_name, column_position,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    count(*) FILTER (column_name LIKE '%_city' AND value <> city) AS changed_count
FROM (
    SELECT
        table_name, city, unnest(names) AS column_name, unnest(cells) AS value,
        generate_subscripts(names, 1) AS column_position
    FROM silver_rows
)
GROUP BY ALL
