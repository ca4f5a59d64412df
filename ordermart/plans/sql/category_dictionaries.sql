WITH entries(table_name, column_name, category) AS (
    SELECT 'data_products', 'product_category_name', product_category_name FROM data_products
    UNION ALL
    SELECT 'data_product_category_name_translation', name, value
    FROM (
        UNPIVOT data_product_category_name_translation
        ON product_category_name, product_category_name_english
    )
)
SELECT
    table_name, column_name, category,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY category) - 1 AS code,
    count(*) AS row_count
FROM entries
WHERE category IS NOT NULL
GROUP BY table_name, column_name, category
