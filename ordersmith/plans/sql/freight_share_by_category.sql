SELECT product_category_name_english, year, month, item_value, freight,
       CASE WHEN item_value <> 0 THEN freight / item_value END AS freight_share
FROM category_monthly_sales
