SELECT product_category_name_english, rank_no, product_id, lines, CAST(value AS DOUBLE) AS item_value
FROM (
  SELECT product_category_name_english, product_id, lines, value,
         CAST(row_number() OVER (PARTITION BY product_category_name_english
                                 ORDER BY lines DESC, value DESC, product_id ASC) AS INTEGER) AS rank_no
  FROM (
    SELECT product_category_name_english, product_id, COUNT(*) AS lines,
           SUM(CAST(price AS DECIMAL(18,2))) AS value
    FROM items_with_products
    GROUP BY 1, 2
  ) g
) r
WHERE rank_no <= 5
