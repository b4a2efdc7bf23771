SELECT purchase_date_key // 100 AS purchase_month, coalesce(customer_state, 'unknown') AS customer_state,
       count(*) AS delivered_orders,
       count(*) FILTER (delivered_customer_date_key > estimated_delivery_date_key) AS late_orders,
       avg(duration) AS mean_days, median(duration)::DOUBLE AS median_days, max(duration)::INT AS max_days
FROM (SELECT *, order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS duration FROM fact_orders)
LEFT JOIN dim_customer USING (customer_key)
WHERE lifecycle_status = 'delivered' AND duration IS NOT NULL
GROUP BY 1, 2
