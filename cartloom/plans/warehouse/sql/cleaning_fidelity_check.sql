WITH both_customers AS (
    SELECT false AS cleaned, * FROM raw_customers
    UNION ALL SELECT true, * EXCLUDE (region_id) FROM $customer_dimension
), both_sellers AS (
    SELECT false AS cleaned, * FROM raw_sellers UNION ALL SELECT true, * FROM $seller_dimension
), both_products AS (
    SELECT false AS cleaned, * FROM $loaded_products
    UNION ALL SELECT true, * FROM $product_dimension
), both_facts AS (
    SELECT false AS cleaned, order_id || '-' || order_item_id AS key, * FROM $warehouse_load
    UNION ALL SELECT true, * FROM $warehouse_cleaning
), cells(cleaned, column_name, value) AS (
    SELECT cleaned, name, value FROM (
        SELECT cleaned, COLUMNS(* EXCLUDE (cleaned))::VARCHAR FROM both_products
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (cleaned, product_id))))
    UNION ALL
    SELECT
        cleaned, unnest(['customer_city', 'customer_state']), unnest([customer_city,
            customer_state])
    FROM both_customers
    UNION ALL
    SELECT cleaned, unnest(['seller_city', 'seller_state']), unnest([seller_city, seller_state])
    FROM both_sellers
    UNION ALL
    SELECT
        cleaned,
        unnest([
            'order_item_key', 'freight_value', 'customer_id', 'seller_id', 'product_id', 'orderdate'
        ]),
        unnest([key, freight_value::VARCHAR, customer_id, seller_id, product_id,
            orderdate::VARCHAR])
    FROM both_facts
), rules(check_name, column_name) AS (
    SELECT 'outer_space', unnest(['customer_city', 'customer_state', 'seller_city', 'seller_state'])
    UNION ALL SELECT 'control_char', unnest(['customer_city', 'customer_state'])
    UNION ALL SELECT 'case', unnest(['seller_city', 'seller_state'])
    UNION ALL SELECT 'missing', unnest([
        'product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm',
        'product_photos_qty', 'product_category_name', 'product_category_name_english'
    ])
    UNION ALL SELECT 'negative', 'freight_value'
    UNION ALL SELECT unnest(['format', 'duplicate']), 'order_item_key'
    UNION ALL SELECT 'orphan', unnest(['customer_id', 'seller_id', 'product_id', 'orderdate'])
), verdicts AS (
    SELECT check_name, column_name, cleaned, CASE check_name
        WHEN 'outer_space' THEN c.value LIKE ' %' OR c.value LIKE '% '
        WHEN 'control_char' THEN regexp_matches(c.value, '\p{Cc}')
        WHEN 'case' THEN c.value <> if(column_name = 'seller_city', cased, upper(c.value))
        WHEN 'missing' THEN coalesce(c.value, '') = ''
        WHEN 'negative' THEN c.value LIKE '-%'
        WHEN 'format' THEN NOT regexp_full_match(c.value, '[0-9a-f]{32}-[0-9]+')
        WHEN 'duplicate' THEN row_number() OVER (PARTITION BY check_name, cleaned, c.value) = 2
        WHEN 'orphan' THEN c.value IS NOT NULL AND k.value IS NULL
    END AS bad
    FROM rules
    LEFT JOIN cells c USING (column_name)
    LEFT JOIN $proper_case_cities ON city = c.value
    LEFT JOIN $dimension_keys k ON k.subject = column_name AND k.value = c.value
)
SELECT
    check_name, column_name, count(*) FILTER (bad AND NOT cleaned) AS bad_before,
    count(*) FILTER (bad AND cleaned) AS bad_after, bad_after = 0 AS passed
FROM verdicts
GROUP BY check_name, column_name
