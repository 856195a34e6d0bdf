WITH keys(subject, copies) AS (
    SELECT 'customers', count(*) FROM raw_customers GROUP BY customer_id
    UNION ALL SELECT 'sellers', count(*) FROM raw_sellers GROUP BY seller_id
    UNION ALL SELECT 'products', count(*) FROM raw_products GROUP BY product_id
    UNION ALL SELECT 'facts', count(*) FROM $delivered_lines GROUP BY order_id, order_item_id
    UNION ALL SELECT unnest(['customers', 'sellers', 'products', 'facts']), 0
), links(subject, value, n) AS (
    SELECT
        unnest(['customer_id', 'seller_id', 'product_id', 'orderdate']),
        unnest([customer_id, seller_id, product_id, orderdate::VARCHAR]), 1
    FROM $delivered_lines
    UNION ALL SELECT 'region_id', region_id::VARCHAR, 1 FROM $customer_dimension
    UNION ALL SELECT 'category_group_id', category_group_id::VARCHAR, 1 FROM $product_groups
    UNION ALL SELECT unnest([
        'customer_id', 'seller_id', 'product_id', 'orderdate', 'region_id', 'category_group_id'
    ]), NULL, 0
), parents AS (
    SELECT * FROM $dimension_keys
    UNION SELECT 'region_id', region_id::VARCHAR FROM state_regions
    UNION SELECT 'category_group_id', group_id::VARCHAR FROM category_groups
), counts(check_name, subject, n) AS (
    SELECT 'rows', subject, sum(copies) FROM keys GROUP BY subject
    UNION ALL
    SELECT 'duplicate_keys', subject, count(*) FILTER (copies > 1) FROM keys GROUP BY subject
    UNION ALL
    SELECT 'nulls', subject, sum(if(value IS NULL, n, 0)) FROM links GROUP BY subject
    UNION ALL
    SELECT 'orphans', subject, count(links.value) - count(parents.value)
    FROM links LEFT JOIN parents USING (subject, value) GROUP BY subject
    UNION ALL
    SELECT 'distinct', 'orderdate', count(DISTINCT orderdate) FROM $delivered_lines
    UNION ALL
    SELECT 'distinct', 'grouped_categories', count(DISTINCT product_category_name)
    FROM $product_groups WHERE group_name IS NOT NULL
)
SELECT check_name, subject, n::BIGINT AS n, CASE
    WHEN check_name IN ('rows', 'distinct') THEN n > 0
    ELSE n = 0 OR (check_name = 'nulls' AND subject IN ('region_id', 'category_group_id'))
END AS passed
FROM counts
