SELECT order_id, payment_type, payment_installments, payment_value
FROM (SELECT DISTINCT * FROM raw_payments)
