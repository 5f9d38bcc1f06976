SELECT i.*
FROM clean_order_items i
WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id = i.order_id)
