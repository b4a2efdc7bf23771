SELECT customer_id, customer_unique_id, $strip(customer_zip_code_prefix) AS customer_zip_code_prefix,
       customer_city, customer_state, 'Brazil' AS country
FROM (SELECT DISTINCT * FROM raw_customers)
