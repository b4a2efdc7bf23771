SELECT column_name, count(scanned) - count(raw) AS null_count, count(parsed) AS valid_count,
       count(raw) - count(parsed) AS invalid_count, min(parsed) AS earliest, max(parsed) AS latest
FROM unnest(['order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
             'order_delivered_customer_date', 'order_estimated_delivery_date', 'shipping_limit_date']) t(column_name)
LEFT JOIN (
    SELECT *, true AS scanned, $time(raw) AS parsed
    FROM (SELECT column_name, raw FROM raw_orders UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
          UNION ALL SELECT 'shipping_limit_date', shipping_limit_date FROM raw_order_items)) USING (column_name)
GROUP BY column_name
