SELECT s.seller_id, s.seller_state,
       COUNT(d.order_id) AS delivered_orders,
       COUNT(d.order_id) FILTER (WHERE d.late) AS late_orders,
       AVG(d.days) AS avg_days_to_delivery
FROM clean_sellers s
LEFT JOIN (
  SELECT DISTINCT i.seller_id, o.order_id,
         date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS days,
         CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) AS late
  FROM clean_order_items i
  JOIN clean_orders o ON o.order_id = i.order_id
  WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
) d ON d.seller_id = s.seller_id
GROUP BY s.seller_id, s.seller_state
