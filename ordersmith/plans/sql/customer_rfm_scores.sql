SELECT customer_unique_id, recency_days, orders, CAST(paid AS DOUBLE) AS paid_value,
       CAST(1 + 5 * (RANK() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY paid) - 1) // COUNT(*) OVER () AS INTEGER) AS value_score
FROM (
  SELECT c.customer_unique_id,
         CAST(date_diff('day', CAST(MAX(o.order_purchase_timestamp) AS DATE), DATE '2024-03-01') AS INTEGER) AS recency_days,
         COUNT(*) AS orders,
         SUM(p.paid) AS paid
  FROM clean_orders o
  JOIN clean_customers_by_customer_id c ON c.customer_id = o.customer_id
  JOIN (SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS paid FROM clean_payments GROUP BY order_id) p
    ON p.order_id = o.order_id
  WHERE o.order_id IN (SELECT order_id FROM clean_order_items WHERE order_id IS NOT NULL)
  GROUP BY c.customer_unique_id
) persons
