SELECT merchant_id, merchant_state, count(i.order_id) AS units, count(DISTINCT i.order_id) AS order_count,
       count(DISTINCT product_key) AS product_count,
       count(DISTINCT i.order_id) FILTER (lifecycle_status = 'cancelled') AS cancelled_orders,
       coalesce(sum(price) FILTER (lifecycle_status <> 'cancelled'), 0)::DECIMAL(24, 2) AS revenue,
       count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_units,
       max(i.order_purchase_timestamp) AS last_sale_at
FROM dim_merchant
LEFT JOIN source_grain_items i USING (merchant_key)
LEFT JOIN fact_orders o ON o.order_id = i.order_id
GROUP BY merchant_id, merchant_state
