WITH span AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS day FROM sales
),
months AS (SELECT month(day) AS month_no, count(*) AS day_count FROM span GROUP BY ALL),
categories AS (
    SELECT category, count(*) / (SELECT count(*) FROM span) AS usual FROM sales GROUP BY category
)
SELECT
    g.category, month_no, day_count,
    count(order_id) AS units,
    coalesce(sum(price), 0)::DOUBLE AS revenue,
    units / day_count AS units_per_day,
    units / day_count / usual AS seasonal_index
FROM (FROM categories, months) g
LEFT JOIN sales s ON s.category IS NOT DISTINCT FROM g.category AND month(sale_date) = month_no
GROUP BY g.category, month_no, day_count, usual
