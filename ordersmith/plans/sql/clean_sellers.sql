SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY seller_id
      ORDER BY seller_zip_code_prefix ASC NULLS LAST, seller_city ASC NULLS LAST, seller_state ASC NULLS LAST) AS rn
  FROM (
    SELECT seller_id, seller_zip_code_prefix,
           lower(trim(seller_city, ' ')) AS seller_city,
           upper(trim(seller_state, ' ')) AS seller_state
    FROM raw_sellers
    WHERE seller_id IS NOT NULL
  ) normalised
) ranked
WHERE rn = 1
  AND seller_state IN ('AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA',
                       'PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO')
