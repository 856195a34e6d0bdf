WITH stages AS (
    SELECT 'raw' AS stage, product_id, COLUMNS('category_name|_(g|cm|qty)\z')::VARCHAR
    FROM raw_products LEFT JOIN category_translation USING (product_category_name)
    UNION ALL BY NAME
    SELECT 'loaded' AS stage, product_id, COLUMNS('category_name|_(g|cm|qty)\z')::VARCHAR
    FROM $loaded_products
    UNION ALL BY NAME
    SELECT 'cleaned' AS stage, product_id, COLUMNS('category_name|_(g|cm|qty)\z')::VARCHAR
    FROM $product_dimension
)
SELECT
    product_id, column_name, max(value) FILTER (stage = 'raw') AS raw_value,
    max(value) FILTER (stage = 'cleaned') AS filled_value
FROM stages UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (stage, product_id)))
GROUP BY product_id, column_name
HAVING coalesce(max(value) FILTER (stage = 'loaded'), '') = ''
