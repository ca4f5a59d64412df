WITH counted AS (
    SELECT
        review_score <= 2 AS is_low,
        list_distinct(regexp_extract_all(lower(review_comment_message), '\p{L}+')) AS words
    FROM data_order_reviews
    WHERE review_comment_message IS NOT NULL AND (review_score <= 2 OR review_score >= 4)
)
SELECT
    word,
    count(*) FILTER (is_low) AS low_reviews,
    count(*) FILTER (NOT is_low) AS high_reviews,
    ((low_reviews + 1) / (SELECT count(*) + 2 FROM counted WHERE is_low))
        / ((high_reviews + 1) / (SELECT count(*) + 2 FROM counted WHERE NOT is_low))
        AS complaint_ratio
FROM (SELECT is_low, unnest(words) AS word FROM counted)
GROUP BY word
HAVING count(*) >= 5
