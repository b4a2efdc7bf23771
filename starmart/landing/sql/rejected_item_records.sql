SELECT file_name, record_no, record_text,
       CASE WHEN names IS NULL THEN 'more fields than the header'
            WHEN NOT regexp_full_match(n.cells[list_position(names, 'order_item_id')], '-?[0-9]{1,9}')
                 THEN 'bad order_item_id'
            WHEN NOT regexp_full_match(n.cells[list_position(names, 'price')], '-?[0-9]{1,9}(\.[0-9]{1,2})?')
                 THEN 'bad price'
            ELSE 'bad freight_value' END AS reason
FROM landed_records r
JOIN landing_records USING (file_name, record_no)
LEFT JOIN named_records n USING (file_name, record_no)
ANTI JOIN csv_scan USING (file_name, record_no)
WHERE starts_with(file_name, 'items_') AND r.row_no > 0
