SELECT period, customer_state, count(*) AS order_count, count(DISTINCT buyer) AS buyer_count,
       sum(total_item_value)::DECIMAL(24, 2) AS item_value, sum(total_payment_value)::DECIMAL(24, 2) AS payment_value
FROM (SELECT *, unnest([strftime(t, '%Y-%m'), strftime(t, '%Y-Q') || quarter(t), strftime(t, '%Y'), 'all']) AS period
      FROM (SELECT *, order_purchase_timestamp AS t, unnest([buyer_state, 'all']) AS customer_state
            FROM buyer_purchases))
GROUP BY period, customer_state
