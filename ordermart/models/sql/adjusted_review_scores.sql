WITH RECURSIVE observations AS (
    SELECT DISTINCT order_id, product_id, seller_id, review_score
    FROM data_order_items JOIN order_scores USING (order_id)
    WHERE product_id IS NOT NULL AND seller_id IS NOT NULL AND review_score IS NOT NULL
),
overall AS (SELECT avg(review_score) AS mean FROM observations),
sides AS (
    SELECT 'product' AS kind, product_id AS entity_id, seller_id AS partner, review_score, mean
    FROM observations, overall
    UNION ALL
    SELECT 'seller', seller_id, product_id, review_score, mean FROM observations, overall
),
effects(step, kind, entity_id, effect) AS (
    SELECT DISTINCT 0, 'seller', seller_id, 0::DOUBLE FROM observations
    UNION ALL
    SELECT step + 1, s.kind, s.entity_id, sum(review_score - mean - effect) / (count(*) + 5)
    FROM effects e JOIN sides s ON s.kind <> e.kind AND s.partner = e.entity_id
    WHERE step < 20
    GROUP BY step, s.kind, s.entity_id
)
SELECT
    kind, entity_id,
    count(*) AS observation_count,
    avg(review_score) AS raw_score,
    any_value(mean + effect) AS adjusted_score
FROM sides JOIN effects USING (kind, entity_id)
WHERE step >= 19
GROUP BY kind, entity_id
