SELECT order_id,
       CASE WHEN order_rows IS NULL THEN 'no_order'
            WHEN items IS NULL THEN 'no_items'
            WHEN NOT any_complete THEN 'incomplete_items'
            WHEN payments IS NULL THEN 'no_payments'
            WHEN paid IS NULL THEN 'incomplete_payments' END AS reason,
       coalesce(items, 0) AS item_rows, coalesce(payments, 0) AS payment_rows,
       coalesce(prices, 0)::DECIMAL(24, 2) AS item_value, coalesce(paid, 0)::DECIMAL(24, 2) AS payment_value
FROM (SELECT order_id, count(*) AS order_rows FROM clean_orders GROUP BY 1)
FULL JOIN (SELECT order_id, count(*) AS items, sum(price) AS prices,
                  bool_or(merchant_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL) AS any_complete
           FROM clean_items GROUP BY 1) USING (order_id)
FULL JOIN (SELECT order_id, count(*) AS payments, sum(payment_value) AS paid FROM clean_payments GROUP BY 1)
     USING (order_id)
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM fact_orders)
