SELECT * FROM exported_orders ANTI JOIN newest_order_messages USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at, lifecycle_status) FROM newest_order_messages
