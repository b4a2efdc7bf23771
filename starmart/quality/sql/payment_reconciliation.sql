SELECT order_id, coalesce(due, 0)::DECIMAL(24, 2) AS amount_due, coalesce(paid, 0)::DECIMAL(24, 2) AS amount_paid,
       (amount_paid - amount_due)::DECIMAL(24, 2) AS difference,
       CASE WHEN due IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payments' WHEN paid = due THEN 'matched'
            WHEN paid > due THEN 'overpaid' ELSE 'underpaid' END AS status
FROM (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS due FROM clean_items GROUP BY 1)
FULL JOIN (SELECT order_id, sum(coalesce(payment_value, 0)) AS paid FROM clean_payments GROUP BY 1) USING (order_id)
WHERE order_id IS NOT NULL
