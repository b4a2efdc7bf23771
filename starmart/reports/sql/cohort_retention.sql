WITH dated AS (
    SELECT *, date_trunc('month', min(order_purchase_timestamp) OVER (PARTITION BY buyer)) AS cohort
    FROM buyer_purchases WHERE buyer IS NOT NULL)
SELECT strftime(cohort, '%Y%m')::INT AS cohort_month,
       date_diff('month', cohort, order_purchase_timestamp)::INT AS months_since, cohort_size,
       count(DISTINCT buyer) AS active_buyers, count(DISTINCT buyer) / cohort_size AS retention,
       sum(total_payment_value)::DECIMAL(24, 2) AS payment_value
FROM dated JOIN (SELECT cohort, count(DISTINCT buyer) AS cohort_size FROM dated GROUP BY cohort) USING (cohort)
GROUP BY 1, 2, 3
