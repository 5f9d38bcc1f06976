SELECT customer_id, customer_unique_id, customer_city, customer_state,
       first_order_date, last_order_date, total_orders,
       CAST(lifetime AS DOUBLE) AS total_lifetime_value,
       CAST(lifetime AS DOUBLE) / total_orders AS avg_order_value,
       span AS days_as_customer,
       CASE WHEN total_orders > 1 THEN span / (total_orders - 1) END AS avg_days_between_orders,
       CASE WHEN total_orders = 1 THEN 'new'
            WHEN date_diff('day', CAST(last_order_date AS DATE), DATE '2024-03-01') > 90 THEN 'inactive'
            ELSE 'regular' END AS customer_status
FROM (
  SELECT customer_id, customer_unique_id, customer_city, customer_state,
         MIN(order_purchase_timestamp) AS first_order_date,
         MAX(order_purchase_timestamp) AS last_order_date,
         COUNT(order_id) AS total_orders,
         SUM(CAST(order_paid_total AS DECIMAL(18,2))) AS lifetime,
         CAST(date_diff('day', CAST(MIN(order_purchase_timestamp) AS DATE), CAST(MAX(order_purchase_timestamp) AS DATE)) AS INTEGER) AS span
  FROM order_facts
  GROUP BY customer_id, customer_unique_id, customer_city, customer_state
) g
