SELECT customer_id, macro_region AS region
FROM raw_customers LEFT JOIN state_regions ON state = customer_state
