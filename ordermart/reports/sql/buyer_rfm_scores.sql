WITH buyers AS (
    SELECT
        customer_unique_id,
        max(max(purchased_at::DATE)) OVER () - max(purchased_at::DATE) AS recency_days,
        count(*) AS order_count,
        coalesce(sum(total_payment), 0)::DOUBLE AS spend
    FROM typed_orders LEFT JOIN order_payments USING (order_id)
    WHERE purchased_at IS NOT NULL AND customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT
    *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
    1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
    1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS spend_score
FROM buyers
