WITH sold AS (
    SELECT order_id, merchant_id, sum(price)::DECIMAL(24, 2) AS item_value,
           greatest(sum(price) * 100, 0)::HUGEINT AS cents
    FROM clean_items WHERE merchant_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
weighed AS (SELECT *, if(sum(cents) OVER (PARTITION BY order_id) > 0, cents, 1) AS weight FROM sold),
laid_out AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id ORDER BY merchant_id) AS so_far,
           sum(weight) OVER (PARTITION BY order_id) AS whole
    FROM weighed),
paid AS (
    SELECT order_id, type_label, sum(payment_value)::DECIMAL(24, 2) AS type_value,
           (sum(payment_value) * 100)::HUGEINT AS due
    FROM (SELECT *, coalesce($title(payment_type), 'Unknown') AS type_label FROM clean_payments)
    WHERE payment_value IS NOT NULL GROUP BY ALL)
SELECT order_id, merchant_id, type_label AS payment_type, item_value, type_value,
       (((due * so_far) // whole - (due * (so_far - weight)) // whole)::DECIMAL(24, 0) * 0.01)::DECIMAL(24, 2)
           AS allocated_value
FROM laid_out JOIN paid USING (order_id)
WHERE order_id IN (SELECT order_id FROM raw_orders)
