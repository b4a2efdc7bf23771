SELECT i.order_id, order_item_id, seller_id AS merchant_id, price, purchased_at, version, merchant_city, merchant_state
FROM (SELECT DISTINCT * FROM raw_order_items) i
LEFT JOIN (SELECT order_id, min($time(order_purchase_timestamp)) AS purchased_at FROM raw_orders GROUP BY order_id) o
       ON o.order_id = i.order_id
LEFT JOIN merchant_history h ON h.merchant_id = seller_id
      AND purchased_at >= coalesce(valid_from, '-infinity') AND purchased_at < coalesce(valid_to, 'infinity')
