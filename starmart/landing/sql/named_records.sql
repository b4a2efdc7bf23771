-- The data records that fit their header, with its normalised names.
SELECT *, list_transform(header, lambda h: translate(lower($strip(h)), ' -', '__')) AS names
FROM landed_records WHERE row_no > 0 AND len(fields) <= len(header)
