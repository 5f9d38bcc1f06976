SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price,
       i.freight_value, i.total_price, p.product_category_name, p.product_name_length,
       p.product_description_length, p.product_photos_qty, p.product_weight_g, p.product_length_cm,
       p.product_height_cm, p.product_width_cm, p.product_category_name_english, p.product_dimension_cm3
FROM clean_order_items i
JOIN clean_products p ON i.product_id = p.product_id
