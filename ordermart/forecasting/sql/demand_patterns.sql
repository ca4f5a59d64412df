WITH products AS (
    SELECT
        product_id,
        count(*) AS series_weeks,
        count(*) FILTER (units > 0) AS selling_weeks,
        var_pop(nullif(units, 0)) / avg(nullif(units, 0)) ** 2 AS cv_squared,
        100 * series_weeks >= 132 * selling_weeks AS is_sparse,
        100 * selling_weeks * sum(units * units) >= 149 * sum(units) * sum(units) AS is_variable
    FROM product_series
    GROUP BY product_id
)
SELECT
    product_id, series_weeks, selling_weeks, series_weeks / selling_weeks AS mean_interval,
    cv_squared,
    CASE
        WHEN is_sparse AND is_variable THEN 'lumpy'
        WHEN is_sparse THEN 'intermittent'
        WHEN is_variable THEN 'erratic'
        ELSE 'smooth'
    END AS pattern
FROM products
