SELECT row_number() OVER (ORDER BY p.order_id, coalesce(p.payment_type, 'unknown'), payment_value, payment_sequential)
           AS fact_payment_key,
       fact_order_key, p.order_id, customer_key, payment_type_key, purchase_date_key, payment_sequential,
       payment_value, order_status, order_purchase_timestamp
FROM (SELECT DISTINCT *, coalesce($title(payment_type), 'Unknown') AS type_label FROM raw_payments) p
JOIN fact_orders o ON o.order_id = p.order_id
LEFT JOIN dim_payment_type t ON t.payment_type = p.type_label
WHERE payment_value IS NOT NULL
