SELECT
    product_id,
    product_category_name AS original_category_name,
    category AS english_category_name,
    CASE WHEN product_category_name IS NOT NULL
        THEN dense_rank() OVER (ORDER BY product_category_name NULLS LAST) - 1
    END AS original_category_name_code,
    CASE WHEN category IS NOT NULL
        THEN dense_rank() OVER (ORDER BY category NULLS LAST) - 1
    END AS english_category_name_code
FROM listed_products
