SELECT row_number() OVER (ORDER BY stored_key NULLS LAST, merchant_id) AS merchant_key, merchant_id,
       merchant_zip_code_prefix, merchant_city, merchant_state, 'Brazil' AS country, changed_at
FROM (SELECT *, max(merchant_key) OVER (PARTITION BY merchant_id) AS stored_key
      FROM (SELECT * FROM dim_merchant UNION ALL BY NAME SELECT * FROM merchant_messages)
      QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY changed_at DESC NULLS LAST) = 1)
