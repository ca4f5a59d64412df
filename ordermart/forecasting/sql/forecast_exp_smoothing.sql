WITH RECURSIVE smoothed(product_id, alpha, week_start, level, squared_error) AS (
    SELECT product_id, tenths / 10, week_start, units::DOUBLE, 0::DOUBLE
    FROM product_series, range(1, 10) AS weights(tenths)
    WHERE week_no = 1
    UNION ALL
    SELECT
        s.product_id, alpha, n.week_start,
        level + alpha * (units - level), squared_error + (units - level) ** 2
    FROM smoothed s
    JOIN product_series n ON n.product_id = s.product_id AND n.week_start = s.week_start + 7
),
fits AS (
    SELECT *, min(squared_error) OVER (PARTITION BY product_id) AS least_error
    FROM smoothed WHERE week_start = (FROM last_week)
)
SELECT
    product_id,
    week_start + 7 AS forecast_week,
    min(alpha) AS alpha,
    arg_min(CASE WHEN level < 1e-9 THEN 0 ELSE level END, alpha) AS forecast_units
FROM fits
WHERE squared_error - least_error <= (1 + least_error) * 1e-9
GROUP BY product_id, week_start
