SELECT order_id || '-' || order_item_id AS order_item_key, *
FROM $warehouse_load
WHERE freight_value IS NULL OR freight_value >= 0
