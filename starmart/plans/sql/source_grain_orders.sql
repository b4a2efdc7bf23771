SELECT o.* REPLACE (i.units AS item_count, i.products AS distinct_product_count, i.amount AS total_item_value,
                    p.amount AS total_payment_value)
FROM fact_orders o
JOIN (SELECT order_id, count(*)::INT AS units, count(DISTINCT product_id)::INT AS products,
             sum(price)::DECIMAL(14, 2) AS amount
      FROM clean_items WHERE merchant_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL
      GROUP BY order_id) i ON i.order_id = o.order_id
JOIN (SELECT order_id, sum(payment_value)::DECIMAL(14, 2) AS amount FROM clean_payments GROUP BY order_id) p
  ON p.order_id = o.order_id
