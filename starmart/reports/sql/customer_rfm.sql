SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (SELECT buyer AS customer_unique_id,
             ((SELECT max(order_purchase_timestamp) FROM buyer_purchases WHERE buyer IS NOT NULL)::DATE
              - max(order_purchase_timestamp)::DATE)::INT AS recency_days,
             count(*) AS order_count, sum(total_payment_value)::DECIMAL(24, 2) AS total_spent
      FROM buyer_purchases WHERE buyer IS NOT NULL GROUP BY buyer)
