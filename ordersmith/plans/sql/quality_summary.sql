SELECT (SELECT COUNT(*) FROM clean_orders) AS total_orders_processed,
       (SELECT COUNT(*) FROM clean_order_items) AS total_order_items_processed,
       (SELECT COUNT(*) FROM clean_payments) AS total_payments_processed,
       (SELECT COUNT(*) FROM orders_without_items) AS orphaned_orders_count,
       (SELECT COUNT(*) FROM items_without_order) AS orphaned_order_items_count,
       (SELECT COUNT(*) FROM items_without_product) AS invalid_product_references_count,
       (SELECT COUNT(*) FROM payments_without_order) AS orphaned_payments_count,
       (SELECT COUNT(*) FROM payment_mismatches) AS payment_mismatch_count,
       (SELECT COUNT(*) FROM order_facts WHERE payment_status = 'unpaid') AS unpaid_orders_count,
       (SELECT COUNT(*) FROM order_facts WHERE payment_status = 'overpaid') AS overpaid_orders_count,
       (SELECT COUNT(*) FROM order_facts WHERE payment_status = 'underpaid') AS underpaid_orders_count,
       (SELECT COUNT(*) FROM delivered_unpaid) AS delivered_but_unpaid_count,
       (SELECT COUNT(*) FROM cancelled_paid) AS cancelled_but_paid_count,
       TIMESTAMP '2024-03-01 00:00:00' AS job_run_timestamp
