SELECT file_name, row_no::INT AS row_no, list_resize(cells, len(header)) AS cells
FROM landed_records
WHERE row_no BETWEEN 1 AND 5 AND file_name IN (SELECT file_name FROM profile_directory)
