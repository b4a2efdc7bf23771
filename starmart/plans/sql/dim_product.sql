SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, min(category) AS product_category_name
FROM (SELECT $strip(product_id) AS product_id, coalesce($title(product_category_name), 'Unknown') AS category
      FROM raw_products WHERE product_id IS NOT NULL)
GROUP BY product_id
