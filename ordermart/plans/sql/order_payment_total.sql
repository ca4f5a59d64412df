SELECT order_id, total_payment::DOUBLE AS total_payment FROM order_payments
