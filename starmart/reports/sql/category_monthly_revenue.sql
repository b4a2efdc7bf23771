WITH monthly AS (
    SELECT coalesce(product_category_name, 'Unknown') AS category, date_trunc('month', purchase_date) AS first_day,
           count(*) AS units, sum(price) AS revenue
    FROM units_sold LEFT JOIN dim_product USING (product_key) WHERE purchase_date IS NOT NULL GROUP BY ALL)
SELECT m.category, strftime(m.first_day, '%Y%m')::INT AS purchase_month, english_name, m.units,
       m.revenue::DECIMAL(24, 2) AS revenue, (m.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0)::DOUBLE AS growth
FROM monthly m
LEFT JOIN monthly p ON p.category = m.category AND p.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN (SELECT category, min(english) AS english_name
           FROM (SELECT $title(product_category_name) AS category, product_category_name_english AS english
                 FROM raw_categories)
           GROUP BY category) t ON t.category = m.category
