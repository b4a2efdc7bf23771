WITH per_table AS (
    SELECT table_name, max(row_count) AS row_count,
           sum(null_count) FILTER (ends_with(column_name, '_key')) AS null_key_count
    FROM star_column_nulls GROUP BY table_name)
SELECT table_name, row_count, null_key_count::BIGINT AS null_key_count,
       (CASE table_name
            WHEN 'fact_orders' THEN (SELECT coalesce(sum(total_payment_value), 0) FROM fact_orders)
            WHEN 'fact_order_items' THEN (SELECT coalesce(sum(line_total_value), 0) FROM fact_order_items)
            WHEN 'fact_payments' THEN (SELECT coalesce(sum(payment_value), 0) FROM fact_payments)
        END)::DECIMAL(24, 2) AS total_value
FROM per_table
UNION ALL SELECT 'total', sum(row_count)::BIGINT, sum(null_key_count)::BIGINT, NULL FROM per_table
