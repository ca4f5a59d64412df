SELECT
    customer_state, customer_city,
    row_number() OVER (place ORDER BY count(*) DESC, product_id) AS popularity_rank,
    product_id,
    count(*) AS units,
    coalesce(sum(price), 0)::DOUBLE AS revenue,
    count(*) / sum(count(*)) OVER place AS city_share
FROM product_sales
WHERE customer_city IS NOT NULL
GROUP BY customer_state, customer_city, product_id
WINDOW place AS (PARTITION BY customer_state, customer_city)
QUALIFY popularity_rank <= 5
