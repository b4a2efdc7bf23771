WITH steps AS (
    SELECT order_id, step, min($time(raw)) AS reached_at,
           list_position(['order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
                          'order_delivered_customer_date'], step) AS place
    FROM raw_orders UNPIVOT (raw FOR step IN (
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date))
    GROUP BY order_id, step)
SELECT a.order_id, a.step AS first_step, b.step AS second_step,
       date_diff('second', b.reached_at, a.reached_at) AS seconds_early
FROM steps a JOIN steps b ON a.order_id = b.order_id AND a.place < b.place AND b.reached_at < a.reached_at
