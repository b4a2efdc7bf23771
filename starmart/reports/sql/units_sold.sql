-- Units of orders that were not cancelled.
SELECT *, order_purchase_timestamp::DATE AS purchase_date
FROM source_grain_items WHERE order_status IS DISTINCT FROM 'canceled'
