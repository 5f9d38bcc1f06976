SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
       o.order_status, o.order_purchase_timestamp, o.order_delivered_customer_date,
       l.due, p.paid, l.total_items_count, l.unique_products_count
FROM clean_orders o
JOIN (
  SELECT order_id,
         SUM(CAST(total_price AS DECIMAL(18,2))) AS due,
         COUNT(order_item_id) AS total_items_count,
         COUNT(DISTINCT product_id) AS unique_products_count
  FROM clean_order_items
  GROUP BY order_id
) l ON l.order_id = o.order_id
LEFT JOIN (
  SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS paid
  FROM clean_payments
  GROUP BY order_id
) p ON p.order_id = o.order_id
JOIN clean_customers c ON c.customer_id = o.customer_id
