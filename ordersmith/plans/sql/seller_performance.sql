SELECT s.seller_id, s.seller_city, s.seller_state,
       COUNT(i.seller_id) AS lines,
       COUNT(DISTINCT i.order_id) AS orders,
       CAST(coalesce(SUM(CAST(i.price AS DECIMAL(18,2))), 0) AS DOUBLE) AS item_value,
       CAST(coalesce(SUM(CAST(i.freight_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS freight,
       MIN(o.order_purchase_timestamp) AS first_sale,
       MAX(o.order_purchase_timestamp) AS last_sale
FROM clean_sellers s
LEFT JOIN clean_order_items i ON i.seller_id = s.seller_id
LEFT JOIN clean_orders o ON o.order_id = i.order_id
GROUP BY s.seller_id, s.seller_city, s.seller_state
