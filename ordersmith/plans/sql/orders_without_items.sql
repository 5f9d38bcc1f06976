SELECT o.*
FROM clean_orders o
WHERE NOT EXISTS (SELECT 1 FROM clean_order_items i WHERE i.order_id = o.order_id)
