SELECT table_name, column_name, rows, null_count, distinct_count, empty_count
FROM (
SELECT 'raw_orders' AS table_name, rows, c.column_name, c.null_count, c.distinct_count, c.empty_count
FROM (SELECT COUNT(*) AS rows, UNNEST([
    {'column_name': 'col0', 'null_count': COUNT(*) FILTER (WHERE col0 IS NULL), 'distinct_count': COUNT(DISTINCT col0), 'empty_count': COUNT(*) FILTER (WHERE col0 = '')},
    {'column_name': 'col1', 'null_count': COUNT(*) FILTER (WHERE col1 IS NULL), 'distinct_count': COUNT(DISTINCT col1), 'empty_count': COUNT(*) FILTER (WHERE col1 = '')},
    {'column_name': 'col2', 'null_count': COUNT(*) FILTER (WHERE col2 IS NULL), 'distinct_count': COUNT(DISTINCT col2), 'empty_count': COUNT(*) FILTER (WHERE col2 = '')},
    {'column_name': 'col3', 'null_count': COUNT(*) FILTER (WHERE col3 IS NULL), 'distinct_count': COUNT(DISTINCT col3), 'empty_count': COUNT(*) FILTER (WHERE col3 = '')},
    {'column_name': 'col4', 'null_count': COUNT(*) FILTER (WHERE col4 IS NULL), 'distinct_count': COUNT(DISTINCT col4), 'empty_count': COUNT(*) FILTER (WHERE col4 = '')},
    {'column_name': 'col5', 'null_count': COUNT(*) FILTER (WHERE col5 IS NULL), 'distinct_count': COUNT(DISTINCT col5), 'empty_count': COUNT(*) FILTER (WHERE col5 = '')},
    {'column_name': 'col6', 'null_count': COUNT(*) FILTER (WHERE col6 IS NULL), 'distinct_count': COUNT(DISTINCT col6), 'empty_count': COUNT(*) FILTER (WHERE col6 = '')},
    {'column_name': 'col7', 'null_count': COUNT(*) FILTER (WHERE col7 IS NULL), 'distinct_count': COUNT(DISTINCT col7), 'empty_count': COUNT(*) FILTER (WHERE col7 = '')}
  ]) AS c FROM raw_orders)
UNION ALL
SELECT 'raw_customers' AS table_name, rows, c.column_name, c.null_count, c.distinct_count, c.empty_count
FROM (SELECT COUNT(*) AS rows, UNNEST([
    {'column_name': 'customer_id', 'null_count': COUNT(*) FILTER (WHERE customer_id IS NULL), 'distinct_count': COUNT(DISTINCT customer_id), 'empty_count': COUNT(*) FILTER (WHERE customer_id = '')},
    {'column_name': 'customer_unique_id', 'null_count': COUNT(*) FILTER (WHERE customer_unique_id IS NULL), 'distinct_count': COUNT(DISTINCT customer_unique_id), 'empty_count': COUNT(*) FILTER (WHERE customer_unique_id = '')},
    {'column_name': 'customer_zip_code_prefix', 'null_count': COUNT(*) FILTER (WHERE customer_zip_code_prefix IS NULL), 'distinct_count': COUNT(DISTINCT customer_zip_code_prefix), 'empty_count': CAST(0 AS BIGINT)},
    {'column_name': 'customer_city', 'null_count': COUNT(*) FILTER (WHERE customer_city IS NULL), 'distinct_count': COUNT(DISTINCT customer_city), 'empty_count': COUNT(*) FILTER (WHERE customer_city = '')},
    {'column_name': 'customer_state', 'null_count': COUNT(*) FILTER (WHERE customer_state IS NULL), 'distinct_count': COUNT(DISTINCT customer_state), 'empty_count': COUNT(*) FILTER (WHERE customer_state = '')}
  ]) AS c FROM raw_customers)
UNION ALL
SELECT 'raw_order_items' AS table_name, rows, c.column_name, c.null_count, c.distinct_count, c.empty_count
FROM (SELECT COUNT(*) AS rows, UNNEST([
    {'column_name': 'order_id', 'null_count': COUNT(*) FILTER (WHERE order_id IS NULL), 'distinct_count': COUNT(DISTINCT order_id), 'empty_count': COUNT(*) FILTER (WHERE order_id = '')},
    {'column_name': 'order_item_id', 'null_count': COUNT(*) FILTER (WHERE order_item_id IS NULL), 'distinct_count': COUNT(DISTINCT order_item_id), 'empty_count': CAST(0 AS BIGINT)},
    {'column_name': 'product_id', 'null_count': COUNT(*) FILTER (WHERE product_id IS NULL), 'distinct_count': COUNT(DISTINCT product_id), 'empty_count': COUNT(*) FILTER (WHERE product_id = '')},
    {'column_name': 'seller_id', 'null_count': COUNT(*) FILTER (WHERE seller_id IS NULL), 'distinct_count': COUNT(DISTINCT seller_id), 'empty_count': COUNT(*) FILTER (WHERE seller_id = '')},
    {'column_name': 'shipping_limit_date', 'null_count': COUNT(*) FILTER (WHERE shipping_limit_date IS NULL), 'distinct_count': COUNT(DISTINCT shipping_limit_date), 'empty_count': COUNT(*) FILTER (WHERE shipping_limit_date = '')},
    {'column_name': 'price', 'null_count': COUNT(*) FILTER (WHERE price IS NULL OR isnan(price)), 'distinct_count': COUNT(DISTINCT CASE WHEN isnan(price) THEN NULL ELSE price END), 'empty_count': CAST(0 AS BIGINT)},
    {'column_name': 'freight_value', 'null_count': COUNT(*) FILTER (WHERE freight_value IS NULL OR isnan(freight_value)), 'distinct_count': COUNT(DISTINCT CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END), 'empty_count': CAST(0 AS BIGINT)}
  ]) AS c FROM raw_order_items)
UNION ALL
SELECT 'raw_order_payments' AS table_name, rows, c.column_name, c.null_count, c.distinct_count, c.empty_count
FROM (SELECT COUNT(*) AS rows, UNNEST([
    {'column_name': 'order_id', 'null_count': COUNT(*) FILTER (WHERE order_id IS NULL), 'distinct_count': COUNT(DISTINCT order_id), 'empty_count': COUNT(*) FILTER (WHERE order_id = '')},
    {'column_name': 'payment_sequential', 'null_count': COUNT(*) FILTER (WHERE payment_sequential IS NULL), 'distinct_count': COUNT(DISTINCT payment_sequential), 'empty_count': CAST(0 AS BIGINT)},
    {'column_name': 'payment_type', 'null_count': COUNT(*) FILTER (WHERE payment_type IS NULL), 'distinct_count': COUNT(DISTINCT payment_type), 'empty_count': COUNT(*) FILTER (WHERE payment_type = '')},
    {'column_name': 'payment_installments', 'null_count': COUNT(*) FILTER (WHERE payment_installments IS NULL), 'distinct_count': COUNT(DISTINCT payment_installments), 'empty_count': CAST(0 AS BIGINT)},
    {'column_name': 'payment_value', 'null_count': COUNT(*) FILTER (WHERE payment_value IS NULL OR isnan(payment_value)), 'distinct_count': COUNT(DISTINCT CASE WHEN isnan(payment_value) THEN NULL ELSE payment_value END), 'empty_count': CAST(0 AS BIGINT)}
  ]) AS c FROM raw_order_payments)
UNION ALL
SELECT 'raw_products' AS table_name, rows, c.column_name, c.null_count, c.distinct_count, c.empty_count
FROM (SELECT COUNT(*) AS rows, UNNEST([
    {'column_name': 'product_id', 'null_count': COUNT(*) FILTER (WHERE product_id IS NULL), 'distinct_count': COUNT(DISTINCT product_id), 'empty_count': COUNT(*) FILTER (WHERE product_id = '')},
    {'column_name': 'product_category_name', 'null_count': COUNT(*) FILTER (WHERE product_category_name IS NULL), 'distinct_count': COUNT(DISTINCT product_category_name), 'empty_count': COUNT(*) FILTER (WHERE product_category_name = '')},
    {'column_name': 'product_name_lenght', 'null_count': COUNT(*) FILTER (WHERE product_name_lenght IS NULL), 'distinct_count': COUNT(DISTINCT product_name_lenght), 'empty_count': CAST(0 AS BIGINT)},
    {'column_name': 'product_description_lenght', 'null_count': COUNT(*) FILTER (WHERE product_description_lenght IS NULL), 'distinct_count': COUNT(DISTINCT product_description_lenght), 'empty_count': CAST(0 AS BIGINT)},
    {'column_name': 'product_photos_qty', 'null_count': COUNT(*) FILTER (WHERE product_photos_qty IS NULL), 'distinct_count': COUNT(DISTINCT product_photos_qty), 'empty_count': CAST(0 AS BIGINT)},
    {'column_name': 'product_weight_g', 'null_count': COUNT(*) FILTER (WHERE product_weight_g IS NULL), 'distinct_count': COUNT(DISTINCT product_weight_g), 'empty_count': CAST(0 AS BIGINT)},
    {'column_name': 'product_length_cm', 'null_count': COUNT(*) FILTER (WHERE product_length_cm IS NULL), 'distinct_count': COUNT(DISTINCT product_length_cm), 'empty_count': CAST(0 AS BIGINT)},
    {'column_name': 'product_height_cm', 'null_count': COUNT(*) FILTER (WHERE product_height_cm IS NULL), 'distinct_count': COUNT(DISTINCT product_height_cm), 'empty_count': CAST(0 AS BIGINT)},
    {'column_name': 'product_width_cm', 'null_count': COUNT(*) FILTER (WHERE product_width_cm IS NULL), 'distinct_count': COUNT(DISTINCT product_width_cm), 'empty_count': CAST(0 AS BIGINT)}
  ]) AS c FROM raw_products)
UNION ALL
SELECT 'raw_category_translation' AS table_name, rows, c.column_name, c.null_count, c.distinct_count, c.empty_count
FROM (SELECT COUNT(*) AS rows, UNNEST([
    {'column_name': 'col0', 'null_count': COUNT(*) FILTER (WHERE col0 IS NULL), 'distinct_count': COUNT(DISTINCT col0), 'empty_count': COUNT(*) FILTER (WHERE col0 = '')},
    {'column_name': 'col1', 'null_count': COUNT(*) FILTER (WHERE col1 IS NULL), 'distinct_count': COUNT(DISTINCT col1), 'empty_count': COUNT(*) FILTER (WHERE col1 = '')}
  ]) AS c FROM raw_category_translation)
UNION ALL
SELECT 'raw_sellers' AS table_name, rows, c.column_name, c.null_count, c.distinct_count, c.empty_count
FROM (SELECT COUNT(*) AS rows, UNNEST([
    {'column_name': 'seller_id', 'null_count': COUNT(*) FILTER (WHERE seller_id IS NULL), 'distinct_count': COUNT(DISTINCT seller_id), 'empty_count': COUNT(*) FILTER (WHERE seller_id = '')},
    {'column_name': 'seller_zip_code_prefix', 'null_count': COUNT(*) FILTER (WHERE seller_zip_code_prefix IS NULL), 'distinct_count': COUNT(DISTINCT seller_zip_code_prefix), 'empty_count': CAST(0 AS BIGINT)},
    {'column_name': 'seller_city', 'null_count': COUNT(*) FILTER (WHERE seller_city IS NULL), 'distinct_count': COUNT(DISTINCT seller_city), 'empty_count': COUNT(*) FILTER (WHERE seller_city = '')},
    {'column_name': 'seller_state', 'null_count': COUNT(*) FILTER (WHERE seller_state IS NULL), 'distinct_count': COUNT(DISTINCT seller_state), 'empty_count': COUNT(*) FILTER (WHERE seller_state = '')}
  ]) AS c FROM raw_sellers)
) t
