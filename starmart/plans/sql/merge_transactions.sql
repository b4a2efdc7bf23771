SELECT o.*, i.merchant_id, i.price, i.product_id, i.shipping_limit_date, p.payment_type, p.payment_value
FROM clean_orders o
LEFT JOIN clean_items i ON i.order_id = o.order_id
LEFT JOIN clean_payments p ON p.order_id = o.order_id
