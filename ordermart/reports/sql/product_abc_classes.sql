WITH ranked AS (
    SELECT
        product_id,
        sum(price) AS own,
        row_number() OVER w AS revenue_rank,
        sum(sum(price)) OVER w AS so_far,
        sum(sum(price)) OVER () AS overall
    FROM product_sales
    WHERE price > 0
    GROUP BY product_id
    WINDOW w AS (ORDER BY sum(price) DESC, product_id)
)
SELECT
    product_id, own::DOUBLE AS revenue, revenue_rank,
    so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
    CASE
        WHEN so_far - own < 0.80 * overall THEN 'A'
        WHEN so_far - own < 0.95 * overall THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
