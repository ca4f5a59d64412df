WITH observations AS (
    SELECT
        row_number() OVER () AS row_no,
        COLUMNS(['price', 'freight_value', 'review_score', 'product_weight_g',
            'product_photos_qty'])::DOUBLE
    FROM data_order_items JOIN order_scores USING (order_id) JOIN data_products USING (product_id)
),
ranked AS (
    SELECT
        row_no, name, value,
        rank() OVER (PARTITION BY name ORDER BY value)
            + (count(*) OVER (PARTITION BY name, value) - 1) / 2 AS mean_rank
    FROM (UNPIVOT (FROM observations WHERE COLUMNS(*) IS NOT NULL) ON COLUMNS(* EXCLUDE row_no))
),
cells AS (
    SELECT
        a.name AS variable_a, b.name AS variable_b, count(*) AS row_count,
        min(a.value) < max(a.value) AND min(b.value) < max(b.value) AS both_vary,
        corr(a.value, b.value) AS by_value, corr(a.mean_rank, b.mean_rank) AS by_rank
    FROM ranked a JOIN ranked b USING (row_no)
    GROUP BY a.name, b.name
),
names(name) AS (
    VALUES ('price'), ('freight_value'), ('review_score'), ('product_weight_g'),
        ('product_photos_qty')
)
SELECT
    variable_a, variable_b, coalesce(row_count, 0) AS row_count,
    CASE WHEN both_vary THEN round(by_value, 6) END AS pearson,
    CASE WHEN both_vary THEN round(by_rank, 6) END AS spearman
FROM (SELECT a.name AS variable_a, b.name AS variable_b FROM names a, names b)
LEFT JOIN cells USING (variable_a, variable_b)
