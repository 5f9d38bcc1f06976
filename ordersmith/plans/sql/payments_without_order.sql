SELECT p.*
FROM clean_payments p
WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id = p.order_id)
