WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(digits) // 2 AS n_bytes
    FROM documents
),
bytes AS (
    SELECT doc_id, n_bytes, unnest(range(n_bytes)) AS position,
        unnest(regexp_extract_all(digits, '..')) AS byte
    FROM texts
),
windows AS (
    SELECT *, CASE WHEN position + 50 <= n_bytes THEN string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) END AS content
    FROM bytes
),
judged AS (
    SELECT doc_id, position, byte,
        content IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING) AS goes
    FROM judged
),
edges AS (
    SELECT *, goes AND NOT lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY position) AS opens
    FROM covered
)
SELECT doc_id, n_bytes, count(*) FILTER (goes) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY position) FILTER (NOT goes), '')))
        AS kept_sha256
FROM texts LEFT JOIN edges USING (doc_id)
GROUP BY doc_id, n_bytes
