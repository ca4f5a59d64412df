WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id, seller_id ORDER BY purchased_at, price
    ) AS sale_no
    FROM product_sales
    WHERE seller_id IS NOT NULL AND price IS NOT NULL
),
islands AS (
    SELECT *, sale_no - row_number() OVER (
        PARTITION BY product_id, seller_id, price ORDER BY sale_no
    ) AS island
    FROM numbered
)
SELECT
    product_id, seller_id,
    row_number() OVER w AS period_no,
    price::DOUBLE AS price,
    (lag(price) OVER w)::DOUBLE AS previous_price,
    min(purchased_at) AS first_sold_at,
    max(purchased_at) AS last_sold_at,
    count(*) AS units
FROM islands
GROUP BY product_id, seller_id, price, island
WINDOW w AS (PARTITION BY product_id, seller_id ORDER BY min(sale_no))
