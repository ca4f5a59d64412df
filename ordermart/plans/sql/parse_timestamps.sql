SELECT
    order_id,
    purchased_at AS order_purchase_timestamp,
    approved_at AS order_approved_at,
    handed_over_at AS order_delivered_carrier_date,
    delivered_at AS order_delivered_customer_date,
    promised_at AS order_estimated_delivery_date
FROM typed_orders
