SELECT product_id, product_category_name_english, number_of_orders, number_of_customers,
       first_sale_date, last_sale_date,
       CAST(exp AS DOUBLE) AS total_revenue_expected,
       CAST(act AS DOUBLE) AS total_actual_revenue,
       CAST(exp AS DOUBLE) / number_of_orders AS expected_revenue_per_product,
       CAST(act AS DOUBLE) / number_of_orders AS actual_revenue_per_product
FROM (
  SELECT product_id, product_category_name_english,
         COUNT(DISTINCT order_id) AS number_of_orders,
         COUNT(DISTINCT customer_id) AS number_of_customers,
         MIN(order_purchase_timestamp) AS first_sale_date,
         MAX(order_purchase_timestamp) AS last_sale_date,
         SUM(CAST(order_calculated_total AS DECIMAL(18,2))) AS exp,
         SUM(CAST(order_paid_total AS DECIMAL(18,2))) AS act
  FROM line_item_facts
  GROUP BY product_id, product_category_name_english
) g
