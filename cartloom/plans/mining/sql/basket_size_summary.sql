WITH sizes(population, size) AS (
    SELECT 'product', len(products) FROM $product_baskets
    UNION ALL SELECT 'frequent_product', count(*) FROM $frequent_members GROUP BY order_id
    UNION ALL SELECT 'category', count(*) FROM $order_groups GROUP BY order_id
    UNION ALL
    SELECT if(is_holiday, 'category_holiday', 'category_non_holiday'), count(*)
    FROM $order_groups JOIN $orders_with_holiday USING (order_id) GROUP BY order_id, is_holiday
    UNION ALL SELECT unnest([
        'product', 'frequent_product', 'category', 'category_holiday', 'category_non_holiday'
    ]), NULL
)
SELECT
    population, count(size) AS n_baskets, avg(size) AS mean_size, stddev_samp(size) AS std_size,
    min(size)::INT AS min_size, quantile_cont(size, 0.25) AS q25,
    quantile_cont(size, 0.5) AS median, quantile_cont(size, 0.75) AS q75,
    max(size)::INT AS max_size, avg((size = 1)::INT) AS single_item_rate,
    count(*) FILTER (size > 1) AS multi_item_count
FROM sizes
GROUP BY population
