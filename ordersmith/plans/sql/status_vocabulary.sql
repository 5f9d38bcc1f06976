SELECT col2 AS raw_status,
       lower(replace(col2, ' ', '')) AS order_status,
       COUNT(*) AS rows,
       coalesce(lower(replace(col2, ' ', '')) IN ('delivered','shipped','canceled','cancelled','unavailable',
                                                  'invoiced','processing','created','approved'), false) AS is_known
FROM raw_orders
WHERE col0 IS DISTINCT FROM 'order_id'
GROUP BY col2
