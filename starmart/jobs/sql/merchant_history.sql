SELECT merchant_id, (row_number() OVER versions)::INT AS version, merchant_zip_code_prefix, merchant_city,
       merchant_state, changed_at AS valid_from, lead(changed_at) OVER versions AS valid_to,
       lead(changed_at) OVER versions IS NULL AS is_current
FROM (SELECT *, [merchant_zip_code_prefix, merchant_city, merchant_state] AS address
      FROM (SELECT * FROM dim_merchant UNION ALL BY NAME SELECT * FROM merchant_messages)
      QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY merchant_id ORDER BY changed_at NULLS FIRST))
WINDOW versions AS (PARTITION BY merchant_id ORDER BY changed_at NULLS FIRST)
