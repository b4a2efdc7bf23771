SELECT order_id, arg_min(COLUMNS(* EXCLUDE (order_id, update_id, changed_at, received_at)), update_id),
       count(DISTINCT update_id) AS message_count
FROM order_updates WHERE order_id IS NOT NULL GROUP BY order_id
