SELECT year, month, customer_state,
       COUNT(*) AS orders,
       CAST(SUM(CAST(order_calculated_total AS DECIMAL(18,2))) AS DOUBLE) AS amount_due,
       CAST(SUM(CAST(order_paid_total AS DECIMAL(18,2))) AS DOUBLE) AS amount_paid,
       COUNT(*) FILTER (WHERE payment_status = 'fully_paid') AS fully_paid_orders
FROM order_facts_by_purchase_month
GROUP BY year, month, customer_state
