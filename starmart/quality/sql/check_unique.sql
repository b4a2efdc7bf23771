SELECT table_name, key_value, if(key_value IS NULL, 'null', 'duplicate') AS violation, count(*) AS row_count
FROM (SELECT 'customers_clean' AS table_name, customer_id AS key_value FROM clean_customers
      UNION ALL SELECT 'merchants_clean', merchant_id FROM clean_merchants
      UNION ALL SELECT 'products_clean', product_id FROM clean_products
      UNION ALL SELECT 'orders_clean', order_id FROM clean_orders)
GROUP BY table_name, key_value HAVING count(*) > 1 OR key_value IS NULL
