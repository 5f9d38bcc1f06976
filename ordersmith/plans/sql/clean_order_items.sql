SELECT order_id,
       CAST(order_item_id AS VARCHAR) AS order_item_id,
       product_id,
       seller_id,
       CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN CAST(try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS shipping_limit_date,
       price,
       freight_value,
       price + freight_value AS total_price
FROM (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END AS freight_value
  FROM raw_order_items
) typed
WHERE price >= 0
