WITH per_table AS (
    SELECT * FROM build_star_schema WHERE starts_with(table_name, 'dim_')
    UNION ALL
    SELECT 'fact_orders', count(*), coalesce(sum(len(keys) - list_count(keys)), 0),
           coalesce(sum(total_payment_value), 0)
    FROM (SELECT [*COLUMNS('_key$')] AS keys, total_payment_value FROM source_grain_orders)
    UNION ALL
    SELECT 'fact_order_items', count(*), coalesce(sum(len(keys) - list_count(keys)), 0), coalesce(sum(price), 0)
    FROM (SELECT [*COLUMNS('_key$')] AS keys, price FROM source_grain_items)
    UNION ALL
    SELECT 'fact_payments', count(*), coalesce(sum(len(keys) - list_count(keys)), 0), coalesce(sum(payment_value), 0)
    FROM (SELECT [*COLUMNS('_key$')] AS keys, payment_value FROM source_grain_payments)
)
SELECT table_name, row_count, null_key_count::BIGINT AS null_key_count, total_value::DECIMAL(24, 2) AS total_value
FROM per_table
UNION ALL SELECT 'total', sum(row_count)::BIGINT, sum(null_key_count)::BIGINT, NULL FROM per_table
