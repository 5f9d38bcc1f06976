SELECT col0 AS order_id,
       col1 AS customer_id,
       lower(replace(col2, ' ', '')) AS order_status,
       CASE WHEN regexp_full_match(col3, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(col3, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS order_purchase_timestamp,
       CASE WHEN regexp_full_match(col4, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(col4, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS order_approved_at,
       CASE WHEN regexp_full_match(col5, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(col5, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS order_delivered_carrier_date,
       CASE WHEN regexp_full_match(col6, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(col6, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS order_delivered_customer_date,
       CASE WHEN regexp_full_match(col7, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(col7, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS order_estimated_delivery_date
FROM raw_orders
WHERE col0 IS NOT NULL AND col0 <> 'order_id'
