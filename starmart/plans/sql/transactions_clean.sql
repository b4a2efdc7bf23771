SELECT order_id, customer_id, order_status,
       $time(m.order_purchase_timestamp) AS order_purchase_timestamp,
       $time(m.order_approved_at) AS order_approved_at,
       $time(m.order_delivered_carrier_date) AS order_delivered_carrier_date,
       $time(m.order_delivered_customer_date) AS order_delivered_customer_date,
       $time(m.order_estimated_delivery_date) AS order_estimated_delivery_date,
       merchant_id, price, product_id, $time(m.shipping_limit_date) AS shipping_limit_date,
       coalesce(payment_type, 'unknown') AS payment_type, payment_value,
       CASE WHEN order_status = 'canceled' THEN 'cancelled'
            WHEN m.order_delivered_customer_date IS NOT NULL THEN 'delivered'
            WHEN m.order_delivered_carrier_date IS NOT NULL THEN 'in_transit'
            ELSE 'pending' END AS lifecycle_status
FROM merge_transactions m
WHERE merchant_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL AND payment_value IS NOT NULL
