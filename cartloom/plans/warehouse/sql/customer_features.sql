SELECT
    customer_id, count(DISTINCT order_id) AS frequency,
    sum(total_item_value)::DECIMAL(21, 2) AS monetary,
    count(*) / count(DISTINCT order_id) AS avg_basket_size,
    count(DISTINCT category_group_id) AS n_categories, region
FROM $facts JOIN $product_groups USING (product_id) JOIN $customer_regions USING (customer_id)
GROUP BY customer_id, region
