SELECT customer_id, customer_unique_id,
       coalesce(customer_zip_code_prefix, 0) AS customer_zip_code_prefix,
       lower(trim(customer_city, ' ')) AS customer_city,
       upper(customer_state) AS customer_state
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY customer_unique_id
      ORDER BY customer_id ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST,
               customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) AS rn
  FROM raw_customers
) ranked
WHERE rn = 1
  AND upper(customer_state) IN ('AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA',
                                'PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO')
