WITH products AS (
    SELECT
        product_id, p.category, count(week_no) AS series_weeks,
        avg(units) FILTER (week_no <= 4) AS launch_rate
    FROM listed_products p LEFT JOIN product_series USING (product_id)
    GROUP BY ALL
),
established AS (SELECT * FROM products WHERE series_weeks >= 4),
young AS (
    SELECT
        *, EXISTS (FROM established e WHERE e.category IS NOT DISTINCT FROM p.category) AS has_peers
    FROM products p WHERE series_weeks < 4
)
SELECT
    y.product_id, y.category, y.series_weeks,
    count(e.product_id) AS peer_count, avg(e.launch_rate) AS forecast_units
FROM young y
LEFT JOIN established e ON e.category IS NOT DISTINCT FROM y.category OR NOT has_peers
GROUP BY ALL
