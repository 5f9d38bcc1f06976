SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
       order_status,
       COUNT(*) AS orders
FROM clean_orders
GROUP BY 1, 2, 3
