SELECT i.order_id, i.order_item_id,
       CASE WHEN i.product_id IN (SELECT product_id FROM clean_products) THEN i.product_id ELSE 'unknown' END AS product_id,
       CASE WHEN i.seller_id IN (SELECT seller_id FROM clean_sellers) THEN i.seller_id ELSE 'unknown' END AS seller_id,
       COALESCE(a.customer_id, 'unknown') AS customer_id,
       CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
       i.price, i.freight_value
FROM clean_order_items i
LEFT JOIN clean_orders o ON o.order_id = i.order_id
LEFT JOIN clean_customers_by_customer_id a ON a.customer_id = o.customer_id
