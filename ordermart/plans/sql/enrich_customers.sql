SELECT
    order_id, customer_id, order_status,
    purchased_at AS order_purchase_timestamp, approved_at AS order_approved_at,
    customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM typed_orders
