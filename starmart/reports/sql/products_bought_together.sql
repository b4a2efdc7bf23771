WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM order_products)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.baskets AS orders_a, b.baskets AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM order_products) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2
