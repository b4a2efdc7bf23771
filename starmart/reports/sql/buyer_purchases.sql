-- Orders with a purchase time that were not cancelled, with their buyer and state.
SELECT o.*, nullif(customer_unique_id, '') AS buyer, coalesce(customer_state, 'unknown') AS buyer_state
FROM source_grain_orders o LEFT JOIN dim_customer USING (customer_key)
WHERE order_purchase_timestamp IS NOT NULL AND lifecycle_status <> 'cancelled'
