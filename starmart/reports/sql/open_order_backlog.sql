WITH spans AS (
    SELECT order_purchase_timestamp::DATE AS opened, total_payment_value AS paid,
           CASE WHEN order_delivered_customer_date IS NOT NULL
                THEN greatest(order_purchase_timestamp, order_delivered_customer_date)::DATE END AS closed
    FROM source_grain_orders
    WHERE order_purchase_timestamp IS NOT NULL AND lifecycle_status <> 'cancelled'
      AND NOT (lifecycle_status = 'delivered' AND order_delivered_customer_date IS NULL))
SELECT d AS snapshot_date, count(*) FILTER (opened = d) AS opened_orders, count(*) FILTER (closed = d) AS closed_orders,
       count(*) FILTER (closed IS NULL OR closed > d) AS open_orders,
       coalesce(sum(paid) FILTER (closed IS NULL OR closed > d), 0)::DECIMAL(24, 2) AS open_value
FROM (SELECT unnest(generate_series(min(opened), greatest(max(opened), max(closed)), INTERVAL 1 DAY))::DATE AS d
      FROM spans)
JOIN spans ON opened <= d
GROUP BY d
