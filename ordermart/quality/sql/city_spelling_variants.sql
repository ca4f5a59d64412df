WITH spellings AS (
    SELECT
        customer_state, customer_city, count(*) AS customer_count,
        trim(regexp_replace(strip_accents(lower(customer_city)), ' +', ' ', 'g'), ' ') AS city_key
    FROM data_customers
    WHERE customer_city IS NOT NULL
    GROUP BY customer_state, customer_city
)
SELECT
    customer_state, customer_city, city_key,
    first(customer_city) OVER (variants ORDER BY customer_count DESC, customer_city)
        AS canonical_city,
    customer_count,
    count(*) OVER variants AS variant_count
FROM spellings
WINDOW variants AS (PARTITION BY customer_state, city_key)
