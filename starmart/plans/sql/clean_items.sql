SELECT order_id, seller_id AS merchant_id, product_id, shipping_limit_date, price, freight_value
FROM (SELECT DISTINCT * FROM raw_order_items)
