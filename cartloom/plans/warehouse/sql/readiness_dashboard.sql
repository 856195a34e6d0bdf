SELECT check_name, result FROM (VALUES
    ('product_baskets', (SELECT count(*)::VARCHAR FROM $product_baskets)),
    ('category_baskets', (SELECT count(*)::VARCHAR FROM $category_baskets)),
    ('customer_features', (SELECT count(*)::VARCHAR FROM $customer_features)),
    ('orders_with_holiday', (SELECT count(*)::VARCHAR FROM $orders_with_holiday)),
    ('holiday_orders', (SELECT count(*)::VARCHAR FROM $orders_with_holiday WHERE is_holiday)),
    ('basket_groups', (SELECT count(DISTINCT group_name)::VARCHAR FROM $order_groups)),
    ('customers_with_region', (SELECT count(region)::VARCHAR FROM $customer_features)),
    ('regions', (SELECT count(DISTINCT region)::VARCHAR FROM $customer_features)),
    ('frequency_range', (SELECT min(frequency) || ' / ' || max(frequency) FROM $customer_features)),
    ('facts', (SELECT count(*)::VARCHAR FROM $facts)),
    ('fact_customers', (SELECT count(DISTINCT customer_id)::VARCHAR FROM $facts)),
    ('fact_products', (SELECT count(DISTINCT product_id)::VARCHAR FROM $facts)),
    ('date_range', (SELECT min(orderdate) || ' .. ' || max(orderdate) FROM $facts)),
    ('grouped_products', (SELECT count(category_group_id)::VARCHAR FROM $product_groups)),
    ('seller_states_upper', (
        SELECT count(*) FILTER (seller_state = upper(seller_state)) || '/' || count(*)
        FROM $seller_dimension
    ))
) results(check_name, result)
