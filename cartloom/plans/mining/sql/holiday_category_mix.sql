SELECT
    is_holiday, group_name AS category_group, count(*) AS n_baskets,
    count(*) / sum(count(*)) OVER (PARTITION BY is_holiday) AS proportion
FROM $order_groups JOIN $orders_with_holiday USING (order_id)
GROUP BY is_holiday, group_name
