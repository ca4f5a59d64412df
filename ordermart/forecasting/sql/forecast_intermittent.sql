WITH gaps AS (
    SELECT *, coalesce((week_start - lag(week_start) OVER w) / 7, 1) AS gap
    FROM selling_weeks
    WINDOW w AS (PARTITION BY product_id ORDER BY week_start)
)
SELECT
    product_id,
    (FROM last_week) + 7 AS forecast_week,
    list_reduce(list(units::DOUBLE ORDER BY week_start), lambda s, x: s + (x - s) / 10)
        AS demand_size,
    list_reduce(list(gap ORDER BY week_start), lambda s, x: s + (x - s) / 10) AS demand_interval,
    demand_size / demand_interval AS forecast_units
FROM gaps
GROUP BY product_id
