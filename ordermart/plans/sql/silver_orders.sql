SELECT
    order_id, customer_id, order_status,
    purchased_at AS order_purchase_timestamp, approved_at AS order_approved_at
FROM typed_orders
