SELECT order_id, CAST(m.due AS DOUBLE) AS calculated_total_oi, CAST(m.paid AS DOUBLE) AS calculated_total_payments,
       CASE WHEN abs(u.due - m.paid) <= 0.01 THEN 'repeated_lines'
            WHEN abs(a.freed - m.paid) <= 0.01 THEN 'missing_freight'
            WHEN abs(u.freed - m.paid) <= 0.01 THEN 'both'
            WHEN m.paid < m.due THEN 'underpaid' ELSE 'overpaid' END AS cause,
       CAST(CASE WHEN abs(u.due - m.paid) <= 0.01 THEN u.due
                 WHEN abs(a.freed - m.paid) <= 0.01 THEN a.freed
                 WHEN abs(u.freed - m.paid) <= 0.01 THEN u.freed END AS DOUBLE) AS corrected_due
FROM _exact_totals m
JOIN (
  SELECT order_id, SUM(CAST(price + COALESCE(freight_value, 0) AS DECIMAL(18,2))) AS freed
  FROM clean_order_items GROUP BY order_id
) a USING (order_id)
JOIN (
  SELECT order_id, SUM(CAST(total_price AS DECIMAL(18,2))) AS due, SUM(CAST(price + COALESCE(freight_value, 0) AS DECIMAL(18,2))) AS freed
  FROM (SELECT DISTINCT * FROM clean_order_items) once GROUP BY order_id
) u USING (order_id)
WHERE abs(m.due - m.paid) > 0.01
