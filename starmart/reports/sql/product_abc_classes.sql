SELECT product_id, revenue, place AS position, so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS place, sum(revenue) OVER ranking AS so_far, sum(revenue) OVER () AS whole
    FROM (SELECT product_id, sum(price)::DECIMAL(24, 2) AS revenue
          FROM units_sold JOIN dim_product USING (product_key) GROUP BY product_id HAVING sum(price) > 0)
    WINDOW ranking AS (ORDER BY revenue DESC, product_id))
