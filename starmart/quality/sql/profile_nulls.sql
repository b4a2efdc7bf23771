WITH readings AS (
    SELECT * REPLACE (if(isnan(geolocation_lat), NULL, geolocation_lat) AS geolocation_lat,
                      if(isnan(geolocation_lng), NULL, geolocation_lng) AS geolocation_lng)
    FROM raw_geolocation)
SELECT table_name, column_name, ordinal_position::INT AS position,
       replace(replace(lower(data_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
       row_count, row_count - filled AS null_count
FROM (
    SELECT 'raw_customers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_customers
    UNION ALL BY NAME
    SELECT 'raw_sellers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_sellers
    UNION ALL BY NAME
    SELECT 'raw_products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_products
    UNION ALL BY NAME
    SELECT 'raw_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_orders
    UNION ALL BY NAME
    SELECT 'raw_order_items' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_order_items
    UNION ALL BY NAME
    SELECT 'raw_payments' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_payments
    UNION ALL BY NAME
    SELECT 'raw_reviews' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_reviews
    UNION ALL BY NAME
    SELECT 'raw_geolocation' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM readings
    UNION ALL BY NAME
    SELECT 'raw_categories' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_categories
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
JOIN information_schema.columns USING (table_name, column_name)
