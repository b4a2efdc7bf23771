-- The address feed, tidied, with one message per merchant and time of change.
SELECT * FROM (
    SELECT $strip(seller_id) AS merchant_id, $strip(seller_zip_code_prefix) AS merchant_zip_code_prefix,
           $title(seller_city) AS merchant_city, upper($strip(seller_state)) AS merchant_state, changed_at, update_id
    FROM seller_updates WHERE seller_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY merchant_id, changed_at ORDER BY update_id DESC) = 1
