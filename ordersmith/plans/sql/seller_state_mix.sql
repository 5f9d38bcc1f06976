SELECT s.seller_state, c.customer_state,
       COUNT(*) AS lines,
       COUNT(DISTINCT i.order_id) AS orders,
       CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DOUBLE) AS item_value,
       COUNT(DISTINCT i.seller_id) AS sellers
FROM clean_order_items i
JOIN clean_sellers s ON s.seller_id = i.seller_id
JOIN clean_orders o ON o.order_id = i.order_id
JOIN (SELECT customer_id, MIN(customer_state) AS customer_state FROM clean_customers GROUP BY customer_id) c ON c.customer_id = o.customer_id
GROUP BY s.seller_state, c.customer_state
