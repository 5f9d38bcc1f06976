SELECT n.product_category_name_english,
       CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month,
       COUNT(*) AS lines,
       COUNT(DISTINCT i.order_id) AS orders,
       CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DOUBLE) AS item_value,
       CAST(SUM(CAST(i.freight_value AS DECIMAL(18,2))) AS DOUBLE) AS freight
FROM clean_order_items i
JOIN clean_orders o ON o.order_id = i.order_id
JOIN (SELECT DISTINCT product_id, product_category_name_english FROM clean_products) n ON n.product_id = i.product_id
GROUP BY 1, 2, 3
