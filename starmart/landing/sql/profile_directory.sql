SELECT file_name, count(*) - 1 AS row_count, max(len(header))::INT AS column_count,
       coalesce(sum(len(header) - list_count(cells)) FILTER (row_no > 0), 0)::BIGINT AS total_nulls
FROM landed_records GROUP BY file_name HAVING bool_and(len(fields) <= len(header))
