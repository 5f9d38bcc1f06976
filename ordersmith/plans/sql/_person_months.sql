SELECT DISTINCT a.customer_unique_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
FROM clean_orders o
JOIN clean_customers_by_customer_id a ON a.customer_id = o.customer_id
WHERE o.order_purchase_timestamp IS NOT NULL
