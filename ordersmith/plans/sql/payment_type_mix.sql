SELECT payment_type,
       COUNT(*) AS payments,
       COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS total_value,
       AVG(payment_installments) AS avg_installments,
       MAX(payment_installments) AS max_installments
FROM clean_payments
GROUP BY payment_type
