SELECT order_id, CAST(SUM(CAST(total_price AS DECIMAL(18,2))) AS DOUBLE) AS calculated_total_oi
FROM clean_order_items
GROUP BY order_id
