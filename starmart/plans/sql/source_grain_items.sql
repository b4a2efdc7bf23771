SELECT row_number() OVER (ORDER BY i.order_id, i.merchant_id, price, i.product_id, deadline) AS fact_order_item_key,
       fact_order_key, i.order_id, customer_key, merchant_key, product_key, purchase_date_key,
       strftime(deadline, '%Y%m%d')::INT AS shipping_limit_date_key, order_status, order_purchase_timestamp,
       deadline AS shipping_limit_date, price, price AS line_total_value
FROM (SELECT *, $time(shipping_limit_date) AS deadline FROM clean_items) i
JOIN fact_orders o ON o.order_id = i.order_id
LEFT JOIN dim_merchant m ON m.merchant_id = i.merchant_id
LEFT JOIN dim_product p ON p.product_id = i.product_id
WHERE i.merchant_id IS NOT NULL AND i.product_id IS NOT NULL AND price IS NOT NULL
