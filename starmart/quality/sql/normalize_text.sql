SELECT raw_text, $strip(raw_text) AS stripped, $title(raw_text) AS title_text, upper($strip(raw_text)) AS upper_text,
       lower($strip(raw_text)) AS lower_text, row_count
FROM (SELECT geolocation_city AS raw_text, count(*) AS row_count
      FROM raw_geolocation WHERE geolocation_city IS NOT NULL GROUP BY 1)
