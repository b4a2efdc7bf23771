WITH known AS (
    SELECT ['customer_id', customer_id] AS id FROM dim_customer
    UNION ALL SELECT ['merchant_id', merchant_id] FROM dim_merchant
    UNION ALL SELECT ['product_id', product_id] FROM dim_product
), sold AS (
    SELECT customer_id, merchant_id, product_id, price
    FROM clean_items
    JOIN (SELECT order_id, min(customer_id) AS customer_id FROM transactions_clean GROUP BY 1) USING (order_id)
    WHERE merchant_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL)
SELECT column_name, id_value,
       if([column_name, $strip(id_value)] IN (SELECT id FROM known), 'padded', 'unknown') AS cause, units, revenue
FROM (SELECT column_name, id_value, count(*) AS units, sum(price)::DECIMAL(24, 2) AS revenue
      FROM sold UNPIVOT (id_value FOR column_name IN (customer_id, merchant_id, product_id)) GROUP BY ALL)
WHERE [column_name, id_value] NOT IN (SELECT id FROM known)
