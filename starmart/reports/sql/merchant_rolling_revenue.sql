SELECT *,
       (sum(revenue) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(24, 2) AS revenue_7d,
       (sum(revenue) OVER (by_day RANGE INTERVAL 29 DAYS PRECEDING))::DECIMAL(24, 2) AS revenue_30d,
       (sum(revenue) OVER by_day)::DECIMAL(24, 2) AS revenue_to_date
FROM (SELECT merchant_id, purchase_date, sum(price)::DECIMAL(24, 2) AS revenue
      FROM units_sold JOIN dim_merchant USING (merchant_key) WHERE purchase_date IS NOT NULL GROUP BY ALL)
WINDOW by_day AS (PARTITION BY merchant_id ORDER BY purchase_date)
