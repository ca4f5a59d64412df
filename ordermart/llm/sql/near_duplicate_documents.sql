WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT doc_id, unnest(
            [concat_ws(' ', words[i], words[i + 1]) FOR i IN range(1, greatest(len(words), 2))]
        ) AS shingle
        FROM split WHERE len(words) > 0
    )
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (FROM shingles JOIN sizes USING (doc_id)) a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY one, other, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, component_id = doc_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
