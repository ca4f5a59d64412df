WITH named AS (
    SELECT
        *,
        'data_' || replace(replace(replace(base_name, '.csv', ''), 'shop_', ''), '_dataset', '')
            AS table_name
    FROM csv_files
)
SELECT
    batch_id, table_name,
    count(*) OVER (PARTITION BY batch_id, table_name) AS file_count,
    file_id, file_path,
    CASE WHEN NOT is_broken THEN len(header) END AS column_count,
    CASE WHEN NOT is_broken THEN record_count END AS row_count,
    NOT bool_or(is_broken) OVER (PARTITION BY batch_id) AS batch_ok
FROM named
QUALIFY file_id = max(file_id) OVER (PARTITION BY batch_id, table_name)
