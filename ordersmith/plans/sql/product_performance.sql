SELECT product_id, product_category_name_english,
       COUNT(DISTINCT order_id) AS number_of_orders,
       COUNT(DISTINCT customer_id) AS number_of_customers,
       MIN(order_purchase_timestamp) AS first_sale_date,
       MAX(order_purchase_timestamp) AS last_sale_date,
       order_calculated_total AS total_revenue_expected,
       order_paid_total AS total_actual_revenue,
       order_calculated_total / COUNT(DISTINCT order_id) AS expected_revenue_per_product,
       order_paid_total / COUNT(DISTINCT order_id) AS actual_revenue_per_product
FROM line_item_facts
GROUP BY product_id, product_category_name_english, order_calculated_total, order_paid_total
