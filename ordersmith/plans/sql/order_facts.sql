SELECT *
FROM order_facts_include_unpaid
WHERE order_paid_total IS NOT NULL
