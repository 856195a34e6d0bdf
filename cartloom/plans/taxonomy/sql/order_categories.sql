SELECT DISTINCT order_id, product_category_name AS category
FROM $delivered_lines JOIN raw_products USING (product_id)
WHERE product_category_name <> ''
