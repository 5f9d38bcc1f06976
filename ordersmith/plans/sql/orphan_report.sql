SELECT orphan_kind, ref_key, COUNT(*) AS n_rows
FROM (
  SELECT 'order_without_items' AS orphan_kind, order_id AS ref_key FROM orders_without_items
  UNION ALL SELECT 'item_without_order', order_id FROM items_without_order
  UNION ALL SELECT 'item_without_product', product_id FROM items_without_product
  UNION ALL SELECT 'payment_without_order', order_id FROM payments_without_order
) t
GROUP BY orphan_kind, ref_key
