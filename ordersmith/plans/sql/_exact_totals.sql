SELECT d.order_id, d.due, p.paid
FROM (SELECT order_id, SUM(CAST(total_price AS DECIMAL(18,2))) AS due FROM clean_order_items GROUP BY order_id) d
JOIN (SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS paid FROM clean_payments GROUP BY order_id) p
  ON d.order_id = p.order_id
WHERE d.due IS NOT NULL
