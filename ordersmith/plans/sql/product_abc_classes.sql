SELECT product_id, CAST(v AS DOUBLE) AS item_value,
       CASE WHEN total <> 0 THEN CAST(ahead AS DOUBLE) / CAST(total AS DOUBLE) END AS share_ahead,
       CASE WHEN total = 0 THEN 'C' WHEN ahead * 100 < total * 80 THEN 'A' WHEN ahead * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
  SELECT product_id, v, SUM(v) OVER () AS total,
         SUM(v) OVER (ORDER BY v DESC RANGE UNBOUNDED PRECEDING) - SUM(v) OVER (PARTITION BY v) AS ahead
  FROM (SELECT product_id, SUM(CAST(price AS DECIMAL(18,2))) AS v FROM clean_order_items GROUP BY product_id) sold
) ranked
