SELECT o.order_id, o.customer_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM raw_customers r WHERE r.customer_id = o.customer_id) THEN 'no_customer_record'
            WHEN NOT EXISTS (SELECT 1 FROM raw_customers r JOIN clean_customers c ON c.customer_unique_id = r.customer_unique_id
                             WHERE r.customer_id = o.customer_id) THEN 'invalid_state'
            ELSE 'merged_into_other_account' END AS reason
FROM clean_orders o
WHERE NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = o.customer_id)
