SELECT
    order_id, order_item_id, product_id, seller_id,
    price::DOUBLE AS price, freight_value::DOUBLE AS freight_value,
    seller_zip_code_prefix, seller_city, seller_state
FROM data_order_items LEFT JOIN clean_sellers USING (seller_id)
