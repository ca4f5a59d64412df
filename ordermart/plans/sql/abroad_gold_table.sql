WITH totals AS (
    SELECT
        country, order_id,
        coalesce(sum(price), 0)::DOUBLE AS total_order_value,
        coalesce(sum(freight_value), 0)::DOUBLE AS total_freight_value,
        count(*) AS number_of_items_ordered
    FROM abroad_units GROUP BY ALL
)
SELECT
    country, order_id, purchased_at AS order_purchase_timestamp, order_item_id, product_id,
    seller_id, price::DOUBLE AS price, freight_value::DOUBLE AS freight_value,
    unnest(paid_cents) / 100 AS payment_value,
    coalesce(list_sum(paid_cents), 0) / 100 AS total_payment,
    total_order_value, total_freight_value, number_of_items_ordered,
    list_avg(rating_points) / 20 AS review_score,
    CASE WHEN town = '' THEN '' ELSE array_to_string(list_transform(
        string_split(town, ''),
        lambda letter, i: CASE
            WHEN i > 1 AND regexp_matches(town[i - 1], '[\p{Lu}\p{Ll}\p{Lt}]') THEN lower(letter)
            ELSE upper(letter)
        END
    ), '') END AS customer_city,
    customer_state, category AS english_category_name
FROM abroad_units JOIN totals USING (country, order_id)
WHERE len(rating_points) > 0
