WITH readings AS (
    SELECT $strip(geolocation_zip_code_prefix) AS zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
           $title(geolocation_city) AS city, upper($strip(geolocation_state)) AS state
    FROM (SELECT DISTINCT * FROM raw_geolocation)
    WHERE zip_code_prefix <> '' AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180)
SELECT *
FROM (SELECT zip_code_prefix, count(*) AS reading_count, median(lat) AS latitude, median(lng) AS longitude
      FROM readings GROUP BY 1)
LEFT JOIN (SELECT zip_code_prefix, city FROM readings WHERE city <> '' GROUP BY 1, 2
           QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY count(*) DESC, city) = 1)
     USING (zip_code_prefix)
LEFT JOIN (SELECT zip_code_prefix, state FROM readings WHERE state <> '' GROUP BY 1, 2
           QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY count(*) DESC, state) = 1)
     USING (zip_code_prefix)
