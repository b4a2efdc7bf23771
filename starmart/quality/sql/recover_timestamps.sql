WITH lost AS (
    SELECT column_name, order_id, raw_text, count(*) AS row_count
    FROM (SELECT column_name, order_id, raw_text FROM raw_orders
          UNPIVOT (raw_text FOR column_name IN (order_purchase_timestamp, order_approved_at,
                   order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date))
          UNION ALL SELECT 'shipping_limit_date', order_id, shipping_limit_date FROM raw_order_items)
    WHERE raw_text IS NOT NULL AND ($time(raw_text)) IS NULL GROUP BY ALL),
taken_apart AS (
    SELECT *, regexp_extract($strip(raw_text),
        '^(\d{4}-\d\d-\d\d)(?:[ T](\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,6}))?)?(?:Z|[+-]\d\d:\d\d)?)?$',
        ['day', 'hours', 'minutes', 'seconds', 'fraction']) AS t
    FROM lost)
SELECT column_name, order_id, raw_text, row_count,
       CASE WHEN t.day >= '0001' AND t.hours < '24' AND t.minutes < '60' AND t.seconds < '60' THEN try_strptime(
           concat_ws(' ', t.day, lpad(t.hours, 2, '0'), lpad(t.minutes, 2, '0'), lpad(t.seconds, 2, '0'),
                     rpad(t.fraction, 6, '0')), '%Y-%m-%d %H %M %S %f') END AS recovered_at
FROM taken_apart
