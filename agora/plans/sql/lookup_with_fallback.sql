-- Every product with its category label.
SELECT p.product_id, p.product_category_name,
       coalesce(t.product_category_name_english, p.product_category_name) AS category_label
FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
