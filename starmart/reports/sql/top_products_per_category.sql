SELECT category, purchase_year,
       (row_number() OVER (PARTITION BY category, purchase_year ORDER BY revenue DESC, product_id))::INT AS position,
       product_id, units, order_count, revenue
FROM (SELECT product_category_name AS category, year(purchase_date)::INT AS purchase_year, product_id,
             count(*) AS units, count(DISTINCT order_id) AS order_count, sum(price)::DECIMAL(24, 2) AS revenue
      FROM units_sold JOIN dim_product USING (product_key) WHERE purchase_date IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10
