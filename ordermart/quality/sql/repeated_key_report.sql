WITH keyed(table_name, key_id, key_no, content) AS (
    SELECT 'data_order_items', order_id, order_item_id, dense_rank() OVER (ORDER BY t)
    FROM data_order_items t
    UNION ALL
    SELECT 'data_order_payments', order_id, payment_sequential, dense_rank() OVER (ORDER BY t)
    FROM data_order_payments t
    UNION ALL
    SELECT 'data_order_reviews', review_id, 0, dense_rank() OVER (ORDER BY t)
    FROM data_order_reviews t
)
SELECT table_name, key_id, key_no, count(*) AS row_count, count(DISTINCT content) AS version_count
FROM keyed
WHERE key_id IS NOT NULL AND key_no IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
