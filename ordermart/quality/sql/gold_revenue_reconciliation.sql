WITH copied AS (
    SELECT category, coalesce(price, 0) AS price, CASE
        WHEN p.product_id IS NOT NULL
            AND i.order_id IN (SELECT order_id FROM data_orders JOIN order_scores USING (order_id))
        THEN (SELECT count(*) FROM data_order_payments y WHERE y.order_id = i.order_id)
        ELSE 0
    END AS copies
    FROM data_order_items i LEFT JOIN listed_products p ON p.product_id = i.product_id
)
SELECT
    category,
    count(*) AS item_rows,
    sum(copies)::BIGINT AS gold_rows,
    sum(price)::DOUBLE AS item_revenue,
    coalesce(sum(price) FILTER (copies = 0), 0)::DOUBLE AS dropped_revenue,
    coalesce(sum(price * (copies - 1)) FILTER (copies > 0), 0)::DOUBLE AS repeated_revenue,
    sum(price * copies)::DOUBLE AS gold_revenue
FROM copied
GROUP BY category
