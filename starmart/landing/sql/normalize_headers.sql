SELECT *, count(*) OVER (PARTITION BY file_name, column_name) > 1 AS collides
FROM (
    SELECT *, regexp_replace(translate(lower($strip(raw_name)), ' -', '__'),
                             '^seller_(id|zip_code_prefix|city|state)$', 'merchant_\1') AS column_name
    FROM (SELECT file_name, generate_subscripts(header, 1)::INT AS position, unnest(header) AS raw_name
          FROM landed_records WHERE row_no = 0))
