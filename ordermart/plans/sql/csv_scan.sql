SELECT
    file_id, record_no,
    max(value) FILTER (column_name = 'review_id') AS review_id,
    max(value) FILTER (column_name = 'order_id') AS order_id,
    max(try_cast(value AS BIGINT)) FILTER (
        column_name = 'review_score' AND regexp_full_match(value, '[+-]?\d{1,18}')
    ) AS review_score,
    max(value) FILTER (column_name = 'review_comment_title') AS review_comment_title,
    max(value) FILTER (column_name = 'review_comment_message') AS review_comment_message,
    max(value) FILTER (column_name = 'review_creation_date') AS review_creation_date,
    max(value) FILTER (column_name = 'review_answer_timestamp') AS review_answer_timestamp
FROM csv_cells JOIN csv_files USING (file_id)
WHERE contains(base_name, 'order_reviews')
GROUP BY file_id, record_no
