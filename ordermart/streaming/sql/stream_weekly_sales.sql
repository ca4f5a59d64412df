SELECT
    week_start, category, customer_state,
    count(*) AS units,
    coalesce(sum(price), 0)::DOUBLE AS revenue,
    coalesce(sum(freight_value), 0)::DOUBLE AS freight
FROM sales
GROUP BY ALL
