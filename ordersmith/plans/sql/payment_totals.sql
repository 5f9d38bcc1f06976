SELECT order_id, CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS calculated_total_payments
FROM clean_payments
GROUP BY order_id
