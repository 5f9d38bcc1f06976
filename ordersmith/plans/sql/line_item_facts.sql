SELECT DISTINCT f.order_id, f.customer_id, f.customer_unique_id, f.customer_city, f.customer_state,
       f.order_status, f.order_purchase_timestamp, f.order_delivered_customer_date,
       p.product_id, p.product_category_name, p.product_category_name_english,
       f.order_calculated_total, f.order_paid_total, f.year, f.month
FROM order_facts f
JOIN clean_order_items i ON i.order_id = f.order_id
JOIN clean_products p ON p.product_id = i.product_id
