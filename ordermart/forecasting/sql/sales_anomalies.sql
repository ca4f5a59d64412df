WITH pairs AS (
    SELECT w.product_id, w.week_start, w.units, e.units AS earlier,
        median(e.units) OVER (PARTITION BY w.product_id, w.week_start)::BIGINT AS usual_units
    FROM product_series w JOIN product_series e USING (product_id)
    WHERE w.week_no > 13 AND w.week_no - e.week_no BETWEEN 1 AND 13
),
judged AS (
    SELECT product_id, week_start, units, usual_units,
        greatest(median(abs(earlier - usual_units)), 1)::BIGINT AS spread
    FROM pairs GROUP BY product_id, week_start, units, usual_units
),
weekly_orders AS (
    SELECT product_id, week_start, count(*) AS order_count, max(units) AS largest
    FROM (SELECT product_id, week_start, order_id, count(*) AS units FROM product_sales GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    judged.*, (units - usual_units) / spread AS score,
    coalesce(order_count, 0) AS order_count, coalesce(largest, 0) AS largest_order_units
FROM judged LEFT JOIN weekly_orders USING (product_id, week_start)
WHERE abs(score) >= 5
