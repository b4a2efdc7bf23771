WITH revised AS (
    SELECT order_id, customer_key,
           strftime($time(order_purchase_timestamp), '%Y%m%d')::INT AS purchase_date_key,
           strftime($time(order_delivered_customer_date), '%Y%m%d')::INT AS delivered_customer_date_key,
           order_status, lifecycle_status, item_count, total_item_value, total_payment_value
    FROM newest_order_messages
    JOIN (SELECT order_id, count(*)::INT AS item_count, sum(price)::DECIMAL(14, 2) AS total_item_value
          FROM clean_items WHERE merchant_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL
          GROUP BY order_id) USING (order_id)
    JOIN (SELECT order_id, sum(payment_value)::DECIMAL(14, 2) AS total_payment_value
          FROM clean_payments WHERE payment_value IS NOT NULL GROUP BY order_id) USING (order_id)
    LEFT JOIN dim_customer USING (customer_id))
SELECT s.fact_order_key, r.*, 'updated' AS load_action FROM revised r JOIN source_grain_orders s USING (order_id)
UNION ALL
SELECT (SELECT count(*) FROM source_grain_orders) + row_number() OVER (ORDER BY order_id), *, 'inserted'
FROM revised ANTI JOIN source_grain_orders USING (order_id)
UNION ALL
SELECT fact_order_key, order_id, customer_key, purchase_date_key, delivered_customer_date_key, order_status,
       lifecycle_status, item_count, total_item_value, total_payment_value, 'kept'
FROM source_grain_orders ANTI JOIN revised USING (order_id)
