SELECT CAST(row_number() OVER (ORDER BY value DESC, seller_id ASC) AS INTEGER) AS rank_no,
       seller_id,
       CAST(value AS DOUBLE) AS item_value,
       lines
FROM (
  SELECT s.seller_id,
         coalesce(SUM(CAST(i.price AS DECIMAL(18,2))), 0) AS value,
         COUNT(i.seller_id) AS lines
  FROM clean_sellers s
  LEFT JOIN clean_order_items i ON i.seller_id = s.seller_id
  GROUP BY s.seller_id
) v
ORDER BY value DESC, seller_id ASC
LIMIT 10
