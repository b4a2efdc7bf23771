SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, day(d)::INT AS day_of_month,
       month(d)::INT AS month_number, monthname(d) AS month_name, quarter(d)::INT AS quarter_number,
       year(d)::INT AS year_number, week(d)::INT AS week_of_year, isodow(d)::INT AS day_of_week_number,
       dayname(d) AS day_of_week_name, isodow(d) IN (6, 7) AS is_weekend
FROM (SELECT DISTINCT unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                              order_delivered_customer_date, order_estimated_delivery_date,
                              shipping_limit_date])::DATE AS d
      FROM transactions_clean)
WHERE d IS NOT NULL
