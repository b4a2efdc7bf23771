-- Rows and nulls of every column of the staging tables.
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (
    SELECT 'customers_clean' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM clean_customers
    UNION ALL BY NAME
    SELECT 'merchants_clean' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM clean_merchants
    UNION ALL BY NAME
    SELECT 'products_clean' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM clean_products
    UNION ALL BY NAME
    SELECT 'orders_clean' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM clean_orders
    UNION ALL BY NAME
    SELECT 'items_clean' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM clean_items
    UNION ALL BY NAME
    SELECT 'transactions_clean' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM transactions_clean
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
