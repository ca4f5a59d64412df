SELECT
    product_id, product_category_name AS original_category_name, category AS english_category_name
FROM listed_products
