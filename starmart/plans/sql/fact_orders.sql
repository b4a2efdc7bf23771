SELECT row_number() OVER (ORDER BY order_id) AS fact_order_key, order_id, customer_key,
       strftime(order_purchase_timestamp, '%Y%m%d')::INT AS purchase_date_key,
       strftime(order_approved_at, '%Y%m%d')::INT AS approved_date_key,
       strftime(order_delivered_carrier_date, '%Y%m%d')::INT AS delivered_carrier_date_key,
       strftime(order_delivered_customer_date, '%Y%m%d')::INT AS delivered_customer_date_key,
       strftime(order_estimated_delivery_date, '%Y%m%d')::INT AS estimated_delivery_date_key,
       o.* EXCLUDE (order_id, customer_id)
FROM (
    SELECT order_id, min(customer_id) AS customer_id, min(order_status) AS order_status,
           min(lifecycle_status) AS lifecycle_status, min(order_purchase_timestamp) AS order_purchase_timestamp,
           min(order_approved_at) AS order_approved_at,
           min(order_delivered_carrier_date) AS order_delivered_carrier_date,
           min(order_delivered_customer_date) AS order_delivered_customer_date,
           min(order_estimated_delivery_date) AS order_estimated_delivery_date,
           count(*)::INT AS item_count, count(DISTINCT product_id)::INT AS distinct_product_count,
           sum(price)::DECIMAL(14, 2) AS total_item_value, sum(payment_value)::DECIMAL(14, 2) AS total_payment_value
    FROM transactions_clean GROUP BY order_id) o
LEFT JOIN dim_customer USING (customer_id)
