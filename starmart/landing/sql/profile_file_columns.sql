SELECT file_name, place::INT AS position, any_value(header[place]) AS raw_name,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'float'
            ELSE 'text' END AS inferred_type,
       count(*) - 1 - count(cell) AS null_count
FROM (SELECT *, CASE WHEN row_no > 0 THEN trim(cells[place], ' ' || chr(9)) END AS cell
      FROM (SELECT *, unnest(range(1, len(header) + 1)) AS place FROM landed_records))
WHERE file_name IN (SELECT file_name FROM profile_directory)
GROUP BY file_name, place
