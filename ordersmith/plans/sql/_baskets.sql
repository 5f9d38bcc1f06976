SELECT DISTINCT order_id, product_id FROM clean_order_items WHERE order_id IS NOT NULL
