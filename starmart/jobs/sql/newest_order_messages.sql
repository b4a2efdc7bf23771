-- Each order's newest message, with its lifecycle status.
SELECT *, CASE WHEN order_status = 'canceled' THEN 'cancelled'
               WHEN order_delivered_customer_date IS NOT NULL THEN 'delivered'
               WHEN order_delivered_carrier_date IS NOT NULL THEN 'in_transit'
               ELSE 'pending' END AS lifecycle_status
FROM order_updates WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
