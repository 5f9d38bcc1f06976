SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY customer_id ASC NULLS LAST, order_status ASC NULLS LAST,
               order_purchase_timestamp ASC NULLS LAST, order_approved_at ASC NULLS LAST,
               order_delivered_carrier_date ASC NULLS LAST, order_delivered_customer_date ASC NULLS LAST,
               order_estimated_delivery_date ASC NULLS LAST) AS rn
  FROM _named_orders
) ranked
WHERE rn = 1
