SELECT *,
       payment_value::DOUBLE / nullif(sum(payment_value) OVER (PARTITION BY purchase_month), 0)::DOUBLE AS value_share
FROM (SELECT purchase_date_key // 100 AS purchase_month, payment_type, count(*) AS payment_count,
             count(DISTINCT order_id) AS order_count, sum(payment_value)::DECIMAL(24, 2) AS payment_value
      FROM source_grain_payments JOIN dim_payment_type USING (payment_type_key)
      WHERE purchase_date_key IS NOT NULL GROUP BY ALL)
