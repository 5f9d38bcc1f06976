SELECT city_key,
       COUNT(DISTINCT city) AS spellings,
       COUNT(*) FILTER (WHERE src = 'c') AS customer_rows,
       COUNT(*) FILTER (WHERE src = 's') AS seller_rows
FROM (
  SELECT city, src,
         regexp_replace(regexp_replace(lower(nfc_normalize(city)), '\s+', ' ', 'g'), '^ | $', '', 'g') AS city_key
  FROM (
    SELECT customer_city AS city, 'c' AS src FROM clean_customers
    UNION ALL
    SELECT seller_city, 's' FROM clean_sellers
  ) u
  WHERE city IS NOT NULL
) k
GROUP BY city_key
HAVING COUNT(DISTINCT city) >= 2
