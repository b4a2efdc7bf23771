WITH fact_rows AS (
    SELECT 'fact_orders' AS table_name, order_id, customer_key FROM fact_orders
    UNION ALL SELECT 'fact_order_items', order_id, customer_key FROM fact_order_items
    UNION ALL SELECT 'fact_payments', order_id, customer_key FROM fact_payments)
SELECT table_name, row_count - coalesce(bad_rows, 0) AS published_rows, coalesce(bad_rows, 0) AS quarantined_rows
FROM (SELECT DISTINCT table_name, row_count FROM star_column_nulls)
LEFT JOIN (SELECT table_name, count(*) AS bad_rows FROM fact_rows
           WHERE order_id IN (SELECT order_id FROM fact_rows WHERE customer_key IS NULL) GROUP BY table_name)
     USING (table_name)
