SELECT 'raw_orders' AS table_name, 'col0' AS key_column, col0 AS key_value, COUNT(*) AS rows,
       COUNT(DISTINCT (col0, col1, col2, col3, col4, col5, col6, col7)) AS distinct_rows
FROM raw_orders WHERE col0 IS NOT NULL AND col0 <> 'order_id' GROUP BY col0 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'raw_customers', 'customer_id', customer_id, COUNT(*),
       COUNT(DISTINCT (customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state))
FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'raw_customers', 'customer_unique_id', customer_unique_id, COUNT(*),
       COUNT(DISTINCT (customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state))
FROM raw_customers WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'raw_products', 'product_id', product_id, COUNT(*),
       COUNT(DISTINCT (product_id, product_category_name, product_name_lenght, product_description_lenght,
                       product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm))
FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'raw_sellers', 'seller_id', seller_id, COUNT(*),
       COUNT(DISTINCT (seller_id, seller_zip_code_prefix, seller_city, seller_state))
FROM raw_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING COUNT(*) >= 2
