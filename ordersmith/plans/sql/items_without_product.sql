SELECT i.*
FROM clean_order_items i
WHERE NOT EXISTS (SELECT 1 FROM clean_products p WHERE p.product_id = i.product_id)
