SELECT * FROM $warehouse_cleaning
QUALIFY count(DISTINCT product_id) OVER (PARTITION BY order_id) >= 2
