SELECT table_name, natural_key, len(versions) AS variants,
       list_filter(names, lambda name, place: list_unique([[version[place]] FOR version IN versions]) > 1)
           AS disputed_columns
FROM (
    SELECT table_name, natural_key, names, list(DISTINCT tidy) AS versions
    FROM (
        SELECT 'dim_customer' AS table_name, $strip(customer_id) AS natural_key,
               ['customer_unique_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state'] AS names,
               [$strip(customer_unique_id), $strip(customer_zip_code_prefix), $title(customer_city),
                upper($strip(customer_state))] AS tidy
        FROM raw_customers
        UNION ALL
        SELECT 'dim_merchant', $strip(seller_id), ['merchant_zip_code_prefix', 'merchant_city', 'merchant_state'],
               [$strip(seller_zip_code_prefix), $title(seller_city), upper($strip(seller_state))]
        FROM raw_sellers
        UNION ALL
        SELECT 'dim_product', $strip(product_id), ['product_category_name'],
               [coalesce($title(product_category_name), 'Unknown')]
        FROM raw_products)
    WHERE natural_key IS NOT NULL GROUP BY ALL)
WHERE len(versions) > 1
