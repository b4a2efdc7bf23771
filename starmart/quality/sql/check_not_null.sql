SELECT table_name, column_name, row_count, null_count AS violation_count, null_count = 0 AS passed
FROM star_column_nulls
WHERE table_name = 'dim_date'
   OR starts_with(table_name, 'fact_') AND column_name IN ('order_id', 'customer_key')
   OR table_name || '.' || column_name IN (
        'dim_customer.customer_key', 'dim_customer.customer_id',
        'dim_merchant.merchant_key', 'dim_merchant.merchant_id',
        'dim_product.product_key', 'dim_product.product_id',
        'dim_payment_type.payment_type_key', 'dim_payment_type.payment_type',
        'fact_orders.fact_order_key', 'fact_order_items.fact_order_item_key', 'fact_payments.fact_payment_key')
