WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM order_products JOIN dim_product USING (product_id) WHERE product_category_name <> 'Unknown'
), everything AS (
    SELECT count(DISTINCT order_id) AS baskets FROM contents
), grown AS (
    SELECT order_id, [category] AS categories, count(*) OVER (PARTITION BY category) AS order_count FROM contents
    UNION ALL
    SELECT order_id, list_append(categories, category), count(*) OVER (PARTITION BY categories, category)
    FROM grown JOIN contents USING (order_id)
    WHERE category > categories[-1] AND order_count >= 3 AND order_count * 500 >= (SELECT baskets FROM everything)
)
SELECT DISTINCT categories, len(categories)::INT AS set_size, order_count, order_count / baskets AS support
FROM grown, everything WHERE order_count >= 3 AND order_count * 500 >= baskets
