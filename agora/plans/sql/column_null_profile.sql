-- Rows, nulls and distinct non-null values of every column of the eight tables.
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, count(*) AS n_rows, count(*) - count(order_id) AS n_null, count(DISTINCT order_id) AS n_distinct FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, count(*) AS n_rows, count(*) - count(customer_id) AS n_null, count(DISTINCT customer_id) AS n_distinct FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_status' AS column_name, count(*) AS n_rows, count(*) - count(order_status) AS n_null, count(DISTINCT order_status) AS n_distinct FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) AS n_rows, count(*) - count(order_purchase_timestamp) AS n_null, count(DISTINCT order_purchase_timestamp) AS n_distinct FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_approved_at' AS column_name, count(*) AS n_rows, count(*) - count(order_approved_at) AS n_null, count(DISTINCT order_approved_at) AS n_distinct FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_carrier_date' AS column_name, count(*) AS n_rows, count(*) - count(order_delivered_carrier_date) AS n_null, count(DISTINCT order_delivered_carrier_date) AS n_distinct FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_customer_date' AS column_name, count(*) AS n_rows, count(*) - count(order_delivered_customer_date) AS n_null, count(DISTINCT order_delivered_customer_date) AS n_distinct FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_estimated_delivery_date' AS column_name, count(*) AS n_rows, count(*) - count(order_estimated_delivery_date) AS n_null, count(DISTINCT order_estimated_delivery_date) AS n_distinct FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) AS n_rows, count(*) - count(order_id) AS n_null, count(DISTINCT order_id) AS n_distinct FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) AS n_rows, count(*) - count(order_item_id) AS n_null, count(DISTINCT order_item_id) AS n_distinct FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) AS n_rows, count(*) - count(product_id) AS n_null, count(DISTINCT product_id) AS n_distinct FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, count(*) AS n_rows, count(*) - count(seller_id) AS n_null, count(DISTINCT seller_id) AS n_distinct FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, count(*) AS n_rows, count(*) - count(shipping_limit_date) AS n_null, count(DISTINCT shipping_limit_date) AS n_distinct FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, count(*) AS n_rows, count(*) - count(price) AS n_null, count(DISTINCT price) AS n_distinct FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, count(*) AS n_rows, count(*) - count(freight_value) AS n_null, count(DISTINCT freight_value) AS n_distinct FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, count(*) AS n_rows, count(*) - count(order_id) AS n_null, count(DISTINCT order_id) AS n_distinct FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, count(*) AS n_rows, count(*) - count(payment_sequential) AS n_null, count(DISTINCT payment_sequential) AS n_distinct FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, count(*) AS n_rows, count(*) - count(payment_type) AS n_null, count(DISTINCT payment_type) AS n_distinct FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, count(*) AS n_rows, count(*) - count(payment_installments) AS n_null, count(DISTINCT payment_installments) AS n_distinct FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, count(*) AS n_rows, count(*) - count(payment_value) AS n_null, count(DISTINCT payment_value) AS n_distinct FROM order_payments
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) AS n_rows, count(*) - count(customer_id) AS n_null, count(DISTINCT customer_id) AS n_distinct FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, count(*) AS n_rows, count(*) - count(customer_unique_id) AS n_null, count(DISTINCT customer_unique_id) AS n_distinct FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) AS n_rows, count(*) - count(customer_zip_code_prefix) AS n_null, count(DISTINCT customer_zip_code_prefix) AS n_distinct FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, count(*) AS n_rows, count(*) - count(customer_city) AS n_null, count(DISTINCT customer_city) AS n_distinct FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, count(*) AS n_rows, count(*) - count(customer_state) AS n_null, count(DISTINCT customer_state) AS n_distinct FROM customers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, count(*) AS n_rows, count(*) - count(seller_id) AS n_null, count(DISTINCT seller_id) AS n_distinct FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, count(*) AS n_rows, count(*) - count(seller_zip_code_prefix) AS n_null, count(DISTINCT seller_zip_code_prefix) AS n_distinct FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, count(*) AS n_rows, count(*) - count(seller_city) AS n_null, count(DISTINCT seller_city) AS n_distinct FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, count(*) AS n_rows, count(*) - count(seller_state) AS n_null, count(DISTINCT seller_state) AS n_distinct FROM sellers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) AS n_rows, count(*) - count(product_id) AS n_null, count(DISTINCT product_id) AS n_distinct FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, count(*) AS n_rows, count(*) - count(product_category_name) AS n_null, count(DISTINCT product_category_name) AS n_distinct FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, count(*) AS n_rows, count(*) - count(product_name_lenght) AS n_null, count(DISTINCT product_name_lenght) AS n_distinct FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, count(*) AS n_rows, count(*) - count(product_description_lenght) AS n_null, count(DISTINCT product_description_lenght) AS n_distinct FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, count(*) AS n_rows, count(*) - count(product_photos_qty) AS n_null, count(DISTINCT product_photos_qty) AS n_distinct FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, count(*) AS n_rows, count(*) - count(product_weight_g) AS n_null, count(DISTINCT product_weight_g) AS n_distinct FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, count(*) AS n_rows, count(*) - count(product_length_cm) AS n_null, count(DISTINCT product_length_cm) AS n_distinct FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, count(*) AS n_rows, count(*) - count(product_height_cm) AS n_null, count(DISTINCT product_height_cm) AS n_distinct FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, count(*) AS n_rows, count(*) - count(product_width_cm) AS n_null, count(DISTINCT product_width_cm) AS n_distinct FROM products
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, count(*) AS n_rows, count(*) - count(product_category_name) AS n_null, count(DISTINCT product_category_name) AS n_distinct FROM category_translation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, count(*) AS n_rows, count(*) - count(product_category_name_english) AS n_null, count(DISTINCT product_category_name_english) AS n_distinct FROM category_translation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count(*) AS n_rows, count(*) - count(geolocation_zip_code_prefix) AS n_null, count(DISTINCT geolocation_zip_code_prefix) AS n_distinct FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, count(*) AS n_rows, count(*) - count(geolocation_lat) AS n_null, count(DISTINCT geolocation_lat) AS n_distinct FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, count(*) AS n_rows, count(*) - count(geolocation_lng) AS n_null, count(DISTINCT geolocation_lng) AS n_distinct FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, count(*) AS n_rows, count(*) - count(geolocation_city) AS n_null, count(DISTINCT geolocation_city) AS n_distinct FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, count(*) AS n_rows, count(*) - count(geolocation_state) AS n_null, count(DISTINCT geolocation_state) AS n_distinct FROM geolocation
