SELECT (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT AS days_late,
       count(*) AS reviewed_orders, avg(review_score) AS mean_score,
       count(*) FILTER (review_score <= 2) AS low_score_orders
FROM (SELECT order_id, review_score FROM raw_reviews WHERE review_score BETWEEN 1 AND 5
      QUALIFY row_number() OVER (
          PARTITION BY order_id ORDER BY $time(review_answer_timestamp) DESC NULLS LAST, review_score) = 1)
JOIN fact_orders USING (order_id)
WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
GROUP BY 1
