SELECT order_id, list(group_name ORDER BY group_name) AS category_groups
FROM $order_groups
GROUP BY order_id
