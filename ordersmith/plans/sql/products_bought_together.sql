SELECT p.product_a, p.product_b, p.orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(p.orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM _baskets) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM (
  SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together
  FROM _baskets x JOIN _baskets y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY 1, 2
) p
JOIN (SELECT product_id, COUNT(*) AS n FROM _baskets GROUP BY 1) a ON a.product_id = p.product_a
JOIN (SELECT product_id, COUNT(*) AS n FROM _baskets GROUP BY 1) b ON b.product_id = p.product_b
