WITH kept_orders AS (
    SELECT * FROM raw_orders WHERE order_id IN (
        SELECT order_id FROM raw_order_items GROUP BY ALL HAVING count(DISTINCT product_id) > 1
    )
), kept_items AS (
    SELECT * FROM raw_order_items SEMI JOIN kept_orders USING (order_id)
), marked(table_name, kept) AS (
    SELECT 'raw_orders', order_id IN (SELECT order_id FROM kept_orders) FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', order_id IN (SELECT order_id FROM kept_orders) FROM raw_order_items
    UNION ALL
    SELECT 'raw_reviews', order_id IN (SELECT order_id FROM kept_orders) FROM raw_reviews
    UNION ALL
    SELECT 'raw_payments', order_id IN (SELECT order_id FROM kept_orders) FROM raw_payments
    UNION ALL
    SELECT 'raw_customers', customer_id IN (SELECT customer_id FROM kept_orders) FROM raw_customers
    UNION ALL
    SELECT 'raw_products', product_id IN (SELECT product_id FROM kept_items) FROM raw_products
    UNION ALL
    SELECT 'raw_sellers', seller_id IN (SELECT seller_id FROM kept_items) FROM raw_sellers
)
SELECT table_name, count(marked.table_name) AS rows_in, count(*) FILTER (kept) AS rows_kept
FROM unnest([
    'raw_orders', 'raw_order_items', 'raw_reviews', 'raw_payments', 'raw_customers',
    'raw_products', 'raw_sellers'
]) extracts(table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
