SELECT * REPLACE (
    price::DOUBLE AS price,
    freight_value::DOUBLE AS freight_value,
    payment_value::DOUBLE AS payment_value,
    total_payment::DOUBLE AS total_payment,
    total_order_value::DOUBLE AS total_order_value,
    total_freight_value::DOUBLE AS total_freight_value
)
FROM gold
