WITH observations AS (
    SELECT
        category, product_id,
        ln(avg(price)) - avg(ln(avg(price))) OVER (PARTITION BY product_id) AS x,
        ln(count(*)) - avg(ln(count(*))) OVER (PARTITION BY product_id) AS y
    FROM product_sales
    WHERE price > 0
    GROUP BY category, product_id, week_start
)
SELECT
    category,
    count(DISTINCT product_id) AS product_count,
    count(*) AS observation_count,
    CASE WHEN sum(x * x) >= 1e-9 THEN round(sum(x * y) / sum(x * x), 6) END AS elasticity
FROM observations
GROUP BY category
