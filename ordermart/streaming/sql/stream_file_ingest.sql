SELECT
    file_id, record_no,
    max(value) FILTER (column_name = 'order_id') AS order_id,
    (max(value) FILTER (column_name = 'order_item_id'))::BIGINT AS order_item_id,
    max(value) FILTER (column_name = 'product_id') AS product_id,
    max(value) FILTER (column_name = 'seller_id') AS seller_id,
    (max(value) FILTER (column_name = 'shipping_limit_date'))::TIMESTAMP AS shipping_limit_date,
    (max(value) FILTER (column_name = 'price'))::DOUBLE AS price,
    (max(value) FILTER (column_name = 'freight_value'))::DOUBLE AS freight_value
FROM csv_cells JOIN csv_verdicts USING (file_id)
WHERE kind = 'order_items' AND verdict = 'ok'
GROUP BY file_id, record_no
