WITH units_sold AS (
    SELECT 'HOME' AS country, order_id, week_start, category, price FROM sales
    UNION ALL
    SELECT country, order_id, date_trunc('week', purchased_at)::DATE, category, price
    FROM abroad_units WHERE purchased_at IS NOT NULL
)
SELECT
    country, week_start, category,
    count(*) AS units,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price), 0)::DOUBLE AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY country, week_start) AS unit_share
FROM units_sold
GROUP BY country, week_start, category
