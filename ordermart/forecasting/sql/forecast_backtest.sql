WITH forecasts AS (
    SELECT
        category, units, week_no,
        (lag(units) OVER w)::DOUBLE AS last_week,
        avg(units) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS mean_4,
        avg(units) OVER (w ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS mean_13
    FROM product_series
    WINDOW w AS (PARTITION BY product_id ORDER BY week_start)
)
SELECT
    category, method,
    count(*) AS forecast_count,
    sum(units)::BIGINT AS actual_units,
    sum(forecast) AS forecast_units,
    avg(abs(units - forecast)) AS mae,
    sqrt(avg((units - forecast) ** 2)) AS rmse,
    sum(abs(units - forecast)) / nullif(sum(units), 0) AS wape
FROM forecasts UNPIVOT (forecast FOR method IN (last_week, mean_4, mean_13))
WHERE week_no > 1
GROUP BY ALL
