SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name
FROM (SELECT DISTINCT * FROM raw_products)
