SELECT p.product_id,
       p.product_category_name,
       p.product_name_lenght AS product_name_length,
       p.product_description_lenght AS product_description_length,
       p.product_photos_qty,
       p.product_weight_g,
       p.product_length_cm,
       p.product_height_cm,
       p.product_width_cm,
       t.product_category_name_english,
       CASE WHEN CAST(p.product_length_cm AS HUGEINT) * p.product_height_cm * p.product_width_cm
                 BETWEEN -9223372036854775808 AND 9223372036854775807
            THEN CAST(CAST(p.product_length_cm AS HUGEINT) * p.product_height_cm * p.product_width_cm AS BIGINT)
       END AS product_dimension_cm3
FROM raw_products p
JOIN (
  SELECT DISTINCT col0 AS product_category_name, col1 AS product_category_name_english
  FROM raw_category_translation
  WHERE col0 <> 'product_category_name'
) t ON p.product_category_name = t.product_category_name
WHERE p.product_id IS NOT NULL
