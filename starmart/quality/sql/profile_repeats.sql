SELECT table_name, coalesce(list_sum(copies), 0)::BIGINT AS row_count,
       row_count - coalesce(len(copies), 0) AS repeated_rows, coalesce(list_max(copies), 0) AS most_copies
FROM (
    SELECT 'raw_customers', list(n) FROM (SELECT count(*) AS n FROM raw_customers r GROUP BY r)
    UNION ALL
    SELECT 'raw_sellers', list(n) FROM (SELECT count(*) AS n FROM raw_sellers r GROUP BY r)
    UNION ALL
    SELECT 'raw_products', list(n) FROM (SELECT count(*) AS n FROM raw_products r GROUP BY r)
    UNION ALL
    SELECT 'raw_orders', list(n) FROM (SELECT count(*) AS n FROM raw_orders r GROUP BY r)
    UNION ALL
    SELECT 'raw_order_items', list(n) FROM (SELECT count(*) AS n FROM raw_order_items r GROUP BY r)
    UNION ALL
    SELECT 'raw_payments', list(n) FROM (SELECT count(*) AS n FROM raw_payments r GROUP BY r)
) counted(table_name, copies)
