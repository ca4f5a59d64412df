-- The views that the SQL definitions of all jobs may use.
WITH
time_rule AS (
    SELECT '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?' AS pattern
),
time_texts AS (
    SELECT unnest([
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date
    ]) AS text
    FROM data_orders
    UNION SELECT shipping_limit_date FROM data_order_items
    UNION SELECT unnest([review_creation_date, review_answer_timestamp]) FROM data_order_reviews
),
readable AS (
    SELECT text, try_cast(text AS TIMESTAMP) AS time
    FROM time_texts
    WHERE regexp_full_match(text, (FROM time_rule))
),
city_titles AS (
    SELECT
        city,
        CASE WHEN city = '' THEN '' ELSE array_to_string(list_transform(
            string_split(city, ''),
            lambda letter, i: CASE
                WHEN i > 1 AND regexp_matches(city[i - 1], '[\p{Lu}\p{Ll}\p{Lt}]') THEN lower(letter)
                ELSE upper(letter)
            END
        ), '') END AS title
    FROM (SELECT customer_city AS city FROM data_customers UNION SELECT seller_city FROM data_sellers)
),
typed_orders AS (
    SELECT
        o.order_id, o.customer_id, o.order_status,
        t1.time AS purchased_at, t2.time AS approved_at, t3.time AS handed_over_at,
        t4.time AS delivered_at, t5.time AS promised_at,
        c.customer_unique_id, c.customer_zip_code_prefix, title AS customer_city, c.customer_state
    FROM data_orders o
    LEFT JOIN readable t1 ON t1.text = order_purchase_timestamp
    LEFT JOIN readable t2 ON t2.text = order_approved_at
    LEFT JOIN readable t3 ON t3.text = order_delivered_carrier_date
    LEFT JOIN readable t4 ON t4.text = order_delivered_customer_date
    LEFT JOIN readable t5 ON t5.text = order_estimated_delivery_date
    LEFT JOIN data_customers c ON c.customer_id = o.customer_id
    LEFT JOIN city_titles ON city = c.customer_city
),
clean_sellers AS (
    SELECT seller_id, seller_zip_code_prefix, title AS seller_city, seller_state
    FROM data_sellers LEFT JOIN city_titles ON city = seller_city
),
listed_products AS (
    SELECT p.*, product_category_name_english AS category
    FROM data_products p
    LEFT JOIN data_product_category_name_translation USING (product_category_name)
),
order_scores AS (
    SELECT order_id, avg(review_score) AS review_score
    FROM data_order_reviews WHERE order_id IS NOT NULL GROUP BY order_id
),
order_payments AS (
    SELECT order_id, coalesce(sum(payment_value), 0) AS total_payment
    FROM data_order_payments WHERE order_id IS NOT NULL GROUP BY order_id
),
order_values AS (
    SELECT
        order_id,
        coalesce(sum(price), 0) AS total_order_value,
        coalesce(sum(freight_value), 0) AS total_freight_value,
        max(order_item_id) AS number_of_items_ordered
    FROM data_order_items WHERE order_id IS NOT NULL GROUP BY order_id
),
gold AS (
    SELECT
        order_id, purchased_at AS order_purchase_timestamp, approved_at AS order_approved_at,
        order_item_id, product_id, seller_id, price, freight_value, payment_value, total_payment,
        total_order_value, total_freight_value, number_of_items_ordered, review_score,
        seller_zip_code_prefix, seller_city, seller_state,
        customer_zip_code_prefix, customer_city, customer_state,
        product_category_name AS original_category_name, category AS english_category_name
    FROM typed_orders
    JOIN data_order_items USING (order_id)
    JOIN data_order_payments USING (order_id)
    JOIN order_payments USING (order_id)
    JOIN order_values USING (order_id)
    JOIN order_scores USING (order_id)
    JOIN listed_products USING (product_id)
    LEFT JOIN clean_sellers USING (seller_id)
),
sales AS (
    SELECT
        i.*, o.* EXCLUDE (order_id), category,
        purchased_at::DATE AS sale_date,
        date_trunc('week', purchased_at)::DATE AS week_start,
        date_trunc('month', purchased_at)::DATE AS month_start
    FROM data_order_items i
    JOIN typed_orders o USING (order_id)
    LEFT JOIN listed_products USING (product_id)
    WHERE purchased_at IS NOT NULL
),
product_sales AS (SELECT * FROM sales WHERE product_id IS NOT NULL),
last_week AS (SELECT max(week_start) FROM product_sales),
selling_weeks AS (
    SELECT
        product_id, category, week_start, count(*) AS units,
        coalesce(sum(price), 0) AS revenue, avg(price) AS mean_price
    FROM product_sales GROUP BY ALL
),
series_weeks AS (
    SELECT
        product_id, category,
        unnest(generate_series(min(week_start), (FROM last_week), INTERVAL 7 DAY))::DATE AS week_start
    FROM selling_weeks GROUP BY product_id, category
),
product_series AS (
    SELECT
        w.*, coalesce(units, 0) AS units, coalesce(revenue, 0) AS revenue, mean_price,
        row_number() OVER (PARTITION BY product_id ORDER BY week_start) AS week_no
    FROM series_weeks w LEFT JOIN selling_weeks USING (product_id, week_start)
),
baskets AS (
    SELECT DISTINCT order_id, product_id FROM data_order_items WHERE product_id IS NOT NULL
),
product_orders AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
product_pairs AS (
    SELECT
        a.product_id AS product_a, b.product_id AS product_b, count(*) AS both_orders,
        oa.orders AS orders_a, ob.orders AS orders_b
    FROM baskets a
    JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    JOIN product_orders oa ON oa.product_id = a.product_id
    JOIN product_orders ob ON ob.product_id = b.product_id
    GROUP BY ALL HAVING count(*) >= 2
),
distinct_updates AS (
    SELECT DISTINCT
        *, CASE WHEN change_type = 'delete' THEN 'deleted' ELSE order_status END AS status
    FROM order_updates
),
abroad_lines AS (
    SELECT
        *, unnest(order_lines) AS line, generate_subscripts(order_lines, 1) AS line_no,
        CASE
            WHEN NOT regexp_full_match(placed_local, '\d\d/\d\d/\d{4} \d\d:\d\d') THEN NULL
            WHEN country = 'XB' THEN try_strptime(placed_local, '%m/%d/%Y %H:%M')
            ELSE try_strptime(placed_local, '%d/%m/%Y %H:%M')
        END AS purchased_at
    FROM abroad_orders
),
abroad_units AS (
    SELECT
        country, order_no::VARCHAR AS order_id,
        row_number() OVER (PARTITION BY country, order_no ORDER BY line_no) AS order_item_id,
        purchased_at, line.sku AS product_id, line.merchant AS seller_id, line.category AS category,
        buyer.province AS customer_state,
        line.unit_cents * 0.01 AS price, line.unit_shipping_cents * 0.01 AS freight_value,
        buyer.town AS town, paid_cents, rating_points
    FROM (SELECT *, unnest(range(line.quantity)) FROM abroad_lines)
),
csv_records AS (
    SELECT
        file_id, record_no - 1 AS record_no,
        list_transform(
            regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        ) AS fields
    FROM (
        SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
        FROM (
            SELECT file_id, list_filter(regexp_extract_all(
                regexp_replace(file_text, '^\x{FEFF}', '') || chr(13) || chr(10),
                '((?:"[^"]*"|[^"\n])*?)\r?\n', 1
            ), lambda record: record <> '') AS records
            FROM csv_drops
        )
    )
),
csv_files AS (
    SELECT
        file_id, batch_id, file_path, regexp_extract(file_path, '[^/]*$') AS base_name,
        any_value(fields) FILTER (record_no = 0) AS header,
        count(*) FILTER (record_no > 0) AS record_count,
        header IS NULL OR max(len(fields)) > len(header)
            OR any_value(len(regexp_extract_all(file_text, '"'))) % 2 = 1 AS is_broken
    FROM csv_drops LEFT JOIN csv_records USING (file_id)
    GROUP BY file_id, batch_id, file_path
),
csv_columns AS (
    SELECT file_id, unnest(header) AS column_name, generate_subscripts(header, 1) AS column_position
    FROM csv_files WHERE NOT is_broken
),
csv_cells AS (
    SELECT file_id, record_no, column_name, CASE WHEN fields[column_position] NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN fields[column_position] END AS value
    FROM csv_records JOIN csv_columns USING (file_id)
    WHERE record_no > 0
),
csv_declared AS (
    SELECT kind, data_type, unnest(names) AS column_name
    FROM (VALUES
        ('order_items', 'text', ['order_id', 'product_id', 'seller_id']),
        ('order_items', 'integer', ['order_item_id']),
        ('order_items', 'money', ['price', 'freight_value']),
        ('order_items', 'time', ['shipping_limit_date']),
        ('order_payments', 'text', ['order_id', 'payment_type']),
        ('order_payments', 'integer', ['payment_sequential', 'payment_installments']),
        ('order_payments', 'money', ['payment_value']),
        ('order_reviews', 'text', [
            'review_id', 'order_id', 'review_comment_title', 'review_comment_message'
        ]),
        ('order_reviews', 'integer', ['review_score']),
        ('order_reviews', 'time', ['review_creation_date', 'review_answer_timestamp']),
        ('orders', 'text', ['order_id', 'customer_id', 'order_status']),
        ('orders', 'time', [
            'order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
            'order_delivered_customer_date', 'order_estimated_delivery_date'
        ])
    ) AS declared(kind, data_type, names)
),
csv_kinds AS (
    SELECT *, list_filter(
        ['order_items', 'order_payments', 'order_reviews', 'orders'],
        lambda kind: contains(base_name, kind)
    )[1] AS kind
    FROM csv_files
),
csv_bad_records AS (
    SELECT file_id, count(DISTINCT record_no) AS bad_records
    FROM csv_cells JOIN csv_kinds USING (file_id) JOIN csv_declared USING (kind, column_name)
    WHERE value IS NOT NULL AND NOT CASE data_type
        WHEN 'integer' THEN regexp_full_match(value, '[+-]?\d{1,18}')
        WHEN 'money' THEN regexp_full_match(value, '[+-]?\d{1,16}(\.\d\d?)?')
        WHEN 'time' THEN regexp_full_match(value, (FROM time_rule))
            AND try_cast(value AS TIMESTAMP) IS NOT NULL
    END
    GROUP BY file_id
),
csv_verdicts AS (
    SELECT file_id, kind, record_count, coalesce(bad_records, 0) AS bad_records, CASE
        WHEN kind IS NULL THEN 'unknown_kind'
        WHEN is_broken THEN 'broken'
        WHEN NOT list_has_all(header, needed) THEN 'missing_column'
        WHEN bad_records > 0 THEN 'bad_value'
        ELSE 'ok'
    END AS verdict
    FROM csv_kinds
    LEFT JOIN csv_bad_records USING (file_id)
    LEFT JOIN (SELECT kind, list(column_name) AS needed FROM csv_declared GROUP BY kind) USING (kind)
)
