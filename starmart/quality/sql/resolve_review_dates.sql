SELECT review_id, order_id, review_score, c.date_key AS creation_date_key, a.date_key AS answer_date_key,
       (created IS NOT NULL AND c.date_key IS NULL)::INT + (answered IS NOT NULL AND a.date_key IS NULL)::INT
           AS missed_days
FROM (SELECT DISTINCT *, $time(review_creation_date) AS created, $time(review_answer_timestamp) AS answered
      FROM raw_reviews)
LEFT JOIN dim_date c ON c.full_date = created::DATE
LEFT JOIN dim_date a ON a.full_date = answered::DATE
