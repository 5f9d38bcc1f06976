SELECT n_orders, COUNT(*) AS persons
FROM (
  SELECT a.customer_unique_id, CAST(COUNT(o.order_id) AS BIGINT) AS n_orders
  FROM clean_customers_by_customer_id a
  LEFT JOIN clean_orders o ON o.customer_id = a.customer_id
  GROUP BY a.customer_unique_id
) p
GROUP BY n_orders
