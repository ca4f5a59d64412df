SELECT
    nullif(english_category_name, '') AS english_category_name,
    count(*) AS row_count,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT product_id) AS product_count,
    coalesce(sum(price), 0)::DOUBLE AS price_total,
    coalesce(sum(payment_value), 0)::DOUBLE AS payment_total,
    min(order_purchase_timestamp) AS first_purchase,
    max(order_purchase_timestamp) AS last_purchase
FROM gold
GROUP BY 1
