SELECT * REPLACE (CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
                  CAST(month(order_purchase_timestamp) AS INTEGER) AS month)
FROM order_facts
