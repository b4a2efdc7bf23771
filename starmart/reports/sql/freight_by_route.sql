SELECT coalesce(merchant_state, 'unknown') AS merchant_state, coalesce(customer_state, 'unknown') AS customer_state,
       count(*) AS units, sum(freight_value)::DECIMAL(24, 2) AS freight_value,
       count(a.latitude + b.latitude) AS located_units,
       avg(2 * 6371 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
       ))) AS mean_km
FROM clean_items
JOIN dim_merchant USING (merchant_id)
JOIN (SELECT order_id, min(customer_id) AS customer_id FROM raw_orders GROUP BY order_id) USING (order_id)
JOIN dim_customer USING (customer_id)
LEFT JOIN zip_locations a ON a.zip_code_prefix = merchant_zip_code_prefix
LEFT JOIN zip_locations b ON b.zip_code_prefix = customer_zip_code_prefix
WHERE freight_value IS NOT NULL
GROUP BY 1, 2
