SELECT order_id, order_rows, s.item_count::BIGINT AS item_rows, payment_rows, f.item_count::BIGINT AS transaction_rows,
       s.total_item_value::DECIMAL(24, 2) AS true_item_value,
       s.total_payment_value::DECIMAL(24, 2) AS true_payment_value,
       (f.total_item_value - s.total_item_value)::DECIMAL(24, 2) AS excess_item_value,
       (f.total_payment_value - s.total_payment_value)::DECIMAL(24, 2) AS excess_payment_value
FROM fact_orders f
JOIN source_grain_orders s USING (order_id)
JOIN (SELECT order_id, count(*) AS order_rows FROM clean_orders GROUP BY 1) USING (order_id)
JOIN (SELECT order_id, count(payment_value) AS payment_rows FROM clean_payments GROUP BY 1) USING (order_id)
WHERE f.item_count > 1
