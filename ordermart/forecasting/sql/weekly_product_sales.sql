SELECT
    product_id, week_start,
    count(*) AS units,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price), 0)::DOUBLE AS revenue,
    coalesce(sum(freight_value), 0)::DOUBLE AS freight,
    avg(price) AS mean_price
FROM product_sales
GROUP BY ALL
