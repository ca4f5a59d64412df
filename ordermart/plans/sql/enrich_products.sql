SELECT
    order_id, order_item_id, product_id, seller_id,
    price::DOUBLE AS price, freight_value::DOUBLE AS freight_value,
    product_category_name AS original_category_name, category AS english_category_name
FROM data_order_items JOIN listed_products USING (product_id)
