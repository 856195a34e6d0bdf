-- The values that each foreign key of the facts may take, as text.
SELECT 'customer_id' AS subject, customer_id AS value FROM raw_customers
UNION ALL SELECT 'seller_id', seller_id FROM raw_sellers
UNION ALL SELECT 'product_id', product_id FROM raw_products
UNION ALL SELECT 'orderdate', date::VARCHAR FROM $date_dimension_load
