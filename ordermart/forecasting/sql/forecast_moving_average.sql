SELECT
    product_id,
    (FROM last_week) + 7 AS forecast_week,
    count(*) AS weeks_used,
    avg(units) AS forecast_units,
    avg(revenue) AS forecast_revenue
FROM product_series
WHERE week_start > (FROM last_week) - 28
GROUP BY product_id
