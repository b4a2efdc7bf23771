SELECT seller_id AS merchant_id, $strip(seller_zip_code_prefix) AS merchant_zip_code_prefix,
       seller_city AS merchant_city, seller_state AS merchant_state, 'Brazil' AS country
FROM (SELECT DISTINCT * FROM raw_sellers)
