SELECT p.product_category_name,
       COUNT(*) AS product_rows,
       (SELECT COUNT(*) FROM clean_order_items i
        WHERE i.product_id IN (SELECT q.product_id FROM raw_products q
                               WHERE q.product_id IS NOT NULL
                                 AND q.product_category_name IS NOT DISTINCT FROM p.product_category_name)) AS affected_lines
FROM raw_products p
WHERE p.product_category_name IS NULL
   OR p.product_category_name NOT IN (SELECT col0 FROM raw_category_translation WHERE col0 <> 'product_category_name')
GROUP BY p.product_category_name
