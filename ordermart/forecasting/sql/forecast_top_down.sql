WITH recent AS (
    SELECT product_id, category, sum(units) AS units, sum((i - 5) * units) AS trend
    FROM (SELECT *, 13 - ((FROM last_week) - week_start) // 7 AS i FROM selling_weeks)
    WHERE i >= 1
    GROUP BY ALL
)
SELECT
    product_id, category,
    (FROM last_week) + 7 AS forecast_week,
    greatest(sum(trend) OVER (PARTITION BY category) / 26, 0) AS category_forecast,
    units / sum(units) OVER (PARTITION BY category) AS product_share,
    category_forecast * product_share AS forecast_units
FROM recent
