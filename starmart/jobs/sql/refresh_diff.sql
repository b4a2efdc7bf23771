SELECT * FROM (
    SELECT n.order_id, if(o.order_id IS NULL, 'added', 'changed') AS change_type,
           if(o.order_id IS NULL, [], list_filter([
               if(n.customer_id IS DISTINCT FROM o.customer_id, 'customer_id', NULL),
               if(n.order_status IS DISTINCT FROM o.order_status, 'order_status', NULL),
               if(n.order_purchase_timestamp IS DISTINCT FROM o.order_purchase_timestamp,
                  'order_purchase_timestamp', NULL),
               if(n.order_approved_at IS DISTINCT FROM o.order_approved_at, 'order_approved_at', NULL),
               if(n.order_delivered_carrier_date IS DISTINCT FROM o.order_delivered_carrier_date,
                  'order_delivered_carrier_date', NULL),
               if(n.order_delivered_customer_date IS DISTINCT FROM o.order_delivered_customer_date,
                  'order_delivered_customer_date', NULL),
               if(n.order_estimated_delivery_date IS DISTINCT FROM o.order_estimated_delivery_date,
                  'order_estimated_delivery_date', NULL)
           ], lambda name: name IS NOT NULL)) AS changed_columns,
           o.order_status AS old_status, n.order_status AS new_status
    FROM upsert_orders n LEFT JOIN exported_orders o ON o.order_id = n.order_id)
WHERE change_type = 'added' OR len(changed_columns) > 0
