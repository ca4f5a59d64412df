SELECT
    file_id, column_name, column_position,
    CASE
        WHEN count(record_no) = 0 THEN 'string'
        WHEN count(value) = 0 THEN 'double'
        WHEN bool_and(regexp_full_match(value, '[+-]?\d{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN 'double'
        WHEN bool_and(regexp_full_match(value, '[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]'))
            THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS value_count,
    count(record_no) - count(value) AS null_count
FROM csv_columns LEFT JOIN csv_cells USING (file_id, column_name)
GROUP BY file_id, column_name, column_position
