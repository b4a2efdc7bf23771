SELECT DISTINCT * FROM raw_orders
