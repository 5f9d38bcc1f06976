SELECT *
FROM raw_order_items
WHERE price <= 0 AND NOT isnan(price)
