SELECT order_id, customer_id, customer_unique_id, customer_city, customer_state, order_status,
       order_purchase_timestamp, order_delivered_customer_date,
       CAST(due AS DOUBLE) AS order_calculated_total,
       CAST(paid AS DOUBLE) AS order_paid_total,
       CASE WHEN paid IS NULL OR paid = 0 THEN 'unpaid'
            WHEN abs(due - paid) <= 0.01 THEN 'fully_paid'
            WHEN paid < due - 0.01 THEN 'underpaid'
            WHEN paid > due + 0.01 THEN 'overpaid'
       END AS payment_status,
       total_items_count,
       unique_products_count,
       CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS days_to_delivery,
       2024 AS year,
       3 AS month
FROM _order_core
