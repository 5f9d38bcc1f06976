SELECT order_id,
       CAST(due AS DOUBLE) AS calculated_total_oi,
       CAST(paid AS DOUBLE) AS calculated_total_payments,
       CAST(abs(due - paid) AS DOUBLE) AS difference
FROM _exact_totals
WHERE abs(due - paid) > 0.01
