SELECT outcome, COUNT(line) AS lines, CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS item_value
FROM (VALUES ('bad_price'), ('unknown_order'), ('unknown_product'), ('unknown_customer'), ('no_payment'), ('kept')) names(outcome)
LEFT JOIN (
  SELECT 1 AS line,
         CASE WHEN NOT isnan(r.price) THEN CAST(r.price AS DECIMAL(18,2)) END AS amount,
         CASE WHEN r.price IS NULL OR isnan(r.price) OR r.price < 0 THEN 'bad_price'
              WHEN o.order_id IS NULL THEN 'unknown_order'
              WHEN NOT EXISTS (SELECT 1 FROM clean_products p WHERE p.product_id = r.product_id) THEN 'unknown_product'
              WHEN NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = o.customer_id) THEN 'unknown_customer'
              WHEN NOT EXISTS (SELECT 1 FROM clean_payments p WHERE p.order_id = r.order_id) THEN 'no_payment'
              ELSE 'kept' END AS outcome
  FROM raw_order_items r LEFT JOIN clean_orders o ON o.order_id = r.order_id
) traced USING (outcome)
GROUP BY outcome
