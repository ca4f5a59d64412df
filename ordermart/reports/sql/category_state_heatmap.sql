WITH states AS (SELECT customer_state, count(*) AS state_units FROM sales GROUP BY ALL),
categories AS (
    SELECT category, count(*) / (SELECT count(*) FROM sales) AS overall FROM sales GROUP BY category
)
SELECT
    g.category, g.customer_state,
    count(order_id) AS units,
    coalesce(sum(price), 0)::DOUBLE AS revenue,
    units / state_units AS state_share,
    units / state_units / overall AS lift
FROM (FROM categories, states) g
LEFT JOIN sales s ON s.category IS NOT DISTINCT FROM g.category
    AND s.customer_state IS NOT DISTINCT FROM g.customer_state
GROUP BY g.category, g.customer_state, state_units, overall
