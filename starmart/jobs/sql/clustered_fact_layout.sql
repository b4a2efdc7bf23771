SELECT table_name, coalesce(purchase_date_key // 100, 0) AS purchase_month, count(*) AS row_count,
       min(customer_key) AS min_customer_key, max(customer_key) AS max_customer_key
FROM (SELECT 'fact_orders' AS table_name, purchase_date_key, customer_key FROM fact_orders
      UNION ALL SELECT 'fact_order_items', purchase_date_key, customer_key FROM fact_order_items
      UNION ALL SELECT 'fact_payments', purchase_date_key, customer_key FROM fact_payments)
GROUP BY 1, 2
