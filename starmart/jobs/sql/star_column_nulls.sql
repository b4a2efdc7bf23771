-- Rows and nulls of every column of the star schema.
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (
    SELECT 'dim_customer' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_customer
    UNION ALL BY NAME
    SELECT 'dim_merchant' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_merchant
    UNION ALL BY NAME
    SELECT 'dim_product' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_product
    UNION ALL BY NAME
    SELECT 'dim_payment_type' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_payment_type
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_date
    UNION ALL BY NAME
    SELECT 'fact_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fact_orders
    UNION ALL BY NAME
    SELECT 'fact_order_items' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fact_order_items
    UNION ALL BY NAME
    SELECT 'fact_payments' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fact_payments
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
