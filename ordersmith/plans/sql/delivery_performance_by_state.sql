SELECT c.customer_state,
       COUNT(*) AS delivered_orders,
       COUNT(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE)) AS late_orders,
       AVG(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE))) AS avg_days_to_delivery,
       CAST(MAX(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE))) AS INTEGER) AS max_days_to_delivery
FROM clean_orders o
JOIN clean_customers c ON c.customer_id = o.customer_id
WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
GROUP BY c.customer_state
