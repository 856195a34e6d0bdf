SELECT * EXCLUDE (basket_type, condition, n_baskets)
FROM $measured_rules
WHERE basket_type = 'category' AND condition = 'all'
