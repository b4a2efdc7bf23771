SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, *
FROM (
    SELECT * FROM (
        SELECT $strip(customer_id) AS customer_id, $strip(customer_unique_id) AS customer_unique_id,
               $strip(customer_zip_code_prefix) AS customer_zip_code_prefix, $title(customer_city) AS customer_city,
               upper($strip(customer_state)) AS customer_state, 'Brazil' AS country
        FROM raw_customers WHERE customer_id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY customer_unique_id, customer_zip_code_prefix, customer_city, customer_state) = 1)
