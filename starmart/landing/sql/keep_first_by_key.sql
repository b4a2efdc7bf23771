SELECT $strip(id) AS customer_id, * EXCLUDE (id)
FROM (
    SELECT cells[list_position(names, 'customer_id')] AS id,
           row_number() OVER (ORDER BY file_name, record_no) AS source_position,
           cells[list_position(names, 'customer_unique_id')] AS customer_unique_id,
           cells[list_position(names, 'customer_zip_code_prefix')] AS customer_zip_code_prefix,
           cells[list_position(names, 'customer_city')] AS customer_city,
           cells[list_position(names, 'customer_state')] AS customer_state
    FROM named_records WHERE starts_with(file_name, 'customers_'))
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY $strip(id) ORDER BY source_position) = 1
