-- The non-empty records of each CSV file, split into fields and numbered from 0, beside the file's header.
SELECT *, row_number() OVER in_file - 1 AS row_no, first_value(fields) OVER in_file AS header,
       list_transform(fields, lambda f: CASE WHEN NOT list_contains(
           ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A',
            '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'], f) THEN f END) AS cells
FROM (
    SELECT file_name, record_no,
           list_transform(regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                          lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM (SELECT *, CASE WHEN record_no = min(record_no) OVER (PARTITION BY file_name)
                         THEN regexp_replace(record_text, '^\x{FEFF}', '') ELSE record_text END AS body
          FROM landing_records WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%')
    WHERE body <> '')
WINDOW in_file AS (PARTITION BY file_name ORDER BY record_no)
