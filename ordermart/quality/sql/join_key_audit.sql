WITH children(relation, key) AS (
    SELECT 'items_orders', order_id FROM data_order_items
    UNION ALL SELECT 'payments_orders', order_id FROM data_order_payments
    UNION ALL SELECT 'reviews_orders', order_id FROM data_order_reviews
    UNION ALL SELECT 'items_products', product_id FROM data_order_items
    UNION ALL SELECT 'items_sellers', seller_id FROM data_order_items
    UNION ALL SELECT 'orders_customers', customer_id FROM data_orders
    UNION ALL SELECT 'products_translation', product_category_name FROM data_products
),
parents(relation, key) AS (
    SELECT unnest(['items_orders', 'payments_orders', 'reviews_orders']), order_id FROM data_orders
    UNION ALL SELECT 'items_products', product_id FROM data_products
    UNION ALL SELECT 'items_sellers', seller_id FROM data_sellers
    UNION ALL SELECT 'orders_customers', customer_id FROM data_customers
    UNION ALL
    SELECT 'products_translation', product_category_name FROM data_product_category_name_translation
),
orphans AS (SELECT * FROM children ANTI JOIN parents USING (relation, key)),
childless AS (SELECT * FROM parents ANTI JOIN children USING (relation, key)),
fan_out AS (SELECT relation, count(key) AS size FROM children GROUP BY relation, key)
SELECT
    name AS relation,
    (SELECT count(*) FROM children WHERE relation = name) AS child_rows,
    (SELECT count(*) FROM children WHERE relation = name AND key IS NULL) AS null_keys,
    (SELECT count(key) FROM orphans WHERE relation = name) AS orphan_rows,
    (SELECT count(DISTINCT key) FROM orphans WHERE relation = name) AS orphan_keys,
    (SELECT count(*) FROM childless WHERE relation = name) AS childless_parents,
    coalesce((SELECT max(size) FROM fan_out WHERE relation = name), 0) AS max_rows_per_key
FROM unnest([
    'items_orders', 'payments_orders', 'reviews_orders', 'items_products', 'items_sellers',
    'orders_customers', 'products_translation'
]) AS relations(name)
