SELECT column_name, key_value, count(*) AS approx_rows,
       (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS value_count
FROM raw_order_items UNPIVOT (key_value FOR column_name IN (order_id, product_id, seller_id))
GROUP BY column_name, key_value
QUALIFY approx_rows * 200 >= value_count
