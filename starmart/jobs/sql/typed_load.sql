SELECT *, CASE WHEN customer_id IS NULL THEN 'null_key'
               WHEN length(customer_id) > 255 OR length(customer_unique_id) > 255
                 OR length(customer_zip_code_prefix) > 20 OR length(customer_city) > 100
                 OR length(customer_state) > 100 OR length(country) > 100 THEN 'too_long'
               WHEN count(*) OVER (PARTITION BY customer_id) > 1 THEN 'duplicate_key'
               ELSE 'loaded' END AS outcome
FROM clean_customers
