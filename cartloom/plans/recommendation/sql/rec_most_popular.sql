SELECT * FROM $popular_lists SEMI JOIN $owned_products USING (customer_unique_id)
