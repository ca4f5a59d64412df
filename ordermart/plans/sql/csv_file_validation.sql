SELECT
    file_id, kind, verdict,
    CASE WHEN verdict IN ('ok', 'bad_value') THEN record_count END AS record_count,
    CASE WHEN verdict IN ('ok', 'bad_value') THEN bad_records END AS bad_records
FROM csv_verdicts
