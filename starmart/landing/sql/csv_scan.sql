SELECT * REPLACE (order_item_id::INT AS order_item_id, price::DECIMAL(14, 2) AS price,
                  freight_value::DECIMAL(14, 2) AS freight_value)
FROM (
    SELECT file_name, record_no, cells[list_position(names, 'order_id')] AS order_id,
           cells[list_position(names, 'order_item_id')] AS order_item_id,
           cells[list_position(names, 'product_id')] AS product_id,
           cells[list_position(names, 'seller_id')] AS seller_id,
           cells[list_position(names, 'shipping_limit_date')] AS shipping_limit_date,
           cells[list_position(names, 'price')] AS price,
           cells[list_position(names, 'freight_value')] AS freight_value
    FROM named_records WHERE starts_with(file_name, 'items_'))
WHERE regexp_full_match(coalesce(order_item_id, '0'), '-?[0-9]{1,9}')
  AND regexp_full_match(coalesce(price, '0'), '-?[0-9]{1,9}(\.[0-9]{1,2})?')
  AND regexp_full_match(coalesce(freight_value, '0'), '-?[0-9]{1,9}(\.[0-9]{1,2})?')
