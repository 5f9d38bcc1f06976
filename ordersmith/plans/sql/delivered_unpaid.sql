SELECT o.*
FROM clean_orders o
WHERE o.order_status = 'delivered'
  AND NOT EXISTS (SELECT 1 FROM clean_payments p WHERE p.order_id = o.order_id)
