SELECT DISTINCT order_id, group_name
FROM $facts JOIN $product_groups USING (product_id)
WHERE group_name IS NOT NULL
