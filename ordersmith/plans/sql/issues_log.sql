SELECT issue_type, issue_description, count, job_run_timestamp
FROM (
  SELECT 'orphaned_orders' AS issue_type, 'Clean orders that have no order line.' AS issue_description, orphaned_orders_count AS count, job_run_timestamp FROM quality_summary
  UNION ALL SELECT 'orphaned_order_items' AS issue_type, 'Order lines whose order is missing or unknown.' AS issue_description, orphaned_order_items_count AS count, job_run_timestamp FROM quality_summary
  UNION ALL SELECT 'invalid_product_references' AS issue_type, 'Order lines whose product is missing from the clean products.' AS issue_description, invalid_product_references_count AS count, job_run_timestamp FROM quality_summary
  UNION ALL SELECT 'orphaned_payments' AS issue_type, 'Payments whose order is unknown.' AS issue_description, orphaned_payments_count AS count, job_run_timestamp FROM quality_summary
  UNION ALL SELECT 'payment_mismatches' AS issue_type, 'Orders whose amount paid differs from the amount due by more than one cent.' AS issue_description, payment_mismatch_count AS count, job_run_timestamp FROM quality_summary
  UNION ALL SELECT 'delivered_but_unpaid' AS issue_type, 'Delivered orders without any payment.' AS issue_description, delivered_but_unpaid_count AS count, job_run_timestamp FROM quality_summary
  UNION ALL SELECT 'cancelled_but_paid' AS issue_type, 'Cancelled orders that have a payment.' AS issue_description, cancelled_but_paid_count AS count, job_run_timestamp FROM quality_summary
) t
