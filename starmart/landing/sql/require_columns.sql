SELECT *, len(missing_columns) = 0 AS is_valid
FROM (
    SELECT file_name, source_name,
           list_sort(list_filter(wanted, lambda name: NOT list_contains(found, name))) AS missing_columns,
           list_sort(list_filter(found, lambda name: NOT list_contains(wanted, name))) AS extra_columns
    FROM (SELECT file_name, list(DISTINCT column_name) AS found FROM normalize_headers GROUP BY file_name)
    JOIN (VALUES
        ('customers', ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city',
                       'customer_state']),
        ('orders', ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at',
                    'order_delivered_carrier_date', 'order_delivered_customer_date', 'order_estimated_delivery_date']),
        ('sellers', ['merchant_id', 'merchant_zip_code_prefix', 'merchant_city', 'merchant_state']),
        ('products', ['product_id', 'product_category_name']),
        ('items', ['order_id', 'merchant_id', 'product_id', 'shipping_limit_date', 'price', 'freight_value']),
        ('payments', ['order_id', 'payment_type', 'payment_installments', 'payment_value'])
    ) sources(source_name, wanted) ON source_name = split_part(file_name, '_', 1))
