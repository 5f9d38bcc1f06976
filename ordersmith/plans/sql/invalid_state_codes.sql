SELECT 'customers' AS source, customer_state AS raw_state, upper(customer_state) AS normalized_state, COUNT(*) AS rows
FROM raw_customers
WHERE customer_state IS NULL
   OR upper(customer_state) NOT IN ('AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA',
                                    'PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO')
GROUP BY customer_state
UNION ALL
SELECT 'sellers', seller_state, upper(trim(seller_state, ' ')), COUNT(*)
FROM raw_sellers
WHERE seller_state IS NULL
   OR upper(trim(seller_state, ' ')) NOT IN ('AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA',
                                             'PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO')
GROUP BY seller_state
