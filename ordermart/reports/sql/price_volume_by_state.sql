WITH weekly AS (
    SELECT customer_state, product_id, week_start, count(*) AS volume, avg(price) AS price
    FROM product_sales WHERE price > 0 GROUP BY ALL
),
steps AS (
    SELECT
        a.customer_state, a.product_id,
        b.price / a.price - 1 AS price_change, b.volume / a.volume - 1 AS volume_change
    FROM weekly a
    JOIN weekly b ON a.product_id = b.product_id AND a.week_start + 7 = b.week_start
        AND a.customer_state IS NOT DISTINCT FROM b.customer_state
)
SELECT
    customer_state,
    count(*) AS step_count,
    count(DISTINCT product_id) AS product_count,
    CASE WHEN stddev_pop(price_change) >= 1e-9 AND stddev_pop(volume_change) >= 1e-9
        THEN round(corr(price_change, volume_change), 6)
    END AS correlation
FROM steps
GROUP BY customer_state
