SELECT
    customer_id, customer_unique_id, customer_zip_code_prefix,
    regexp_replace(trim(customer_city, ' '), '\p{Cc}', '', 'g') AS customer_city,
    regexp_replace(trim(customer_state, ' '), '\p{Cc}', '', 'g') AS customer_state,
    region_id
FROM raw_customers c LEFT JOIN state_regions ON state = c.customer_state
