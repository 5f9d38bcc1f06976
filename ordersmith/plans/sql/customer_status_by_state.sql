SELECT customer_state, customer_status,
       COUNT(*) AS customers,
       CAST(SUM(CAST(total_lifetime_value AS DECIMAL(18,2))) AS DOUBLE) AS lifetime_value,
       CAST(SUM(total_orders) AS BIGINT) AS orders
FROM customer_summary
GROUP BY customer_state, customer_status
