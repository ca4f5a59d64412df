WITH counted AS (
    SELECT
        customer_unique_id, purchased_at, total_order_value,
        date_trunc('month', min(purchased_at) OVER (PARTITION BY customer_unique_id))::DATE
            AS cohort_month
    FROM typed_orders LEFT JOIN order_values USING (order_id)
    WHERE purchased_at IS NOT NULL AND customer_unique_id IS NOT NULL
),
sizes AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM counted GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, purchased_at::DATE) AS months_since,
    cohort_size,
    count(DISTINCT customer_unique_id) AS active_buyers,
    count(*) AS order_count,
    coalesce(sum(total_order_value), 0)::DOUBLE AS revenue,
    active_buyers / cohort_size AS retention
FROM counted JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
