SELECT
    grouping(month_start, category, customer_state) AS rolled_up,
    month_start, category, customer_state,
    count(*) AS units,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price), 0)::DOUBLE AS revenue,
    coalesce(sum(freight_value), 0)::DOUBLE AS freight
FROM sales
GROUP BY CUBE (month_start, category, customer_state)
HAVING count(*) > 0
