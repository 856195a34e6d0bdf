SELECT 'Most-Popular' AS system, customer_unique_id, product_id FROM $rec_most_popular
UNION ALL SELECT 'Category-Popular', customer_unique_id, product_id FROM $rec_category_popular
UNION ALL SELECT 'Apriori-only', customer_unique_id, product_id FROM $rec_rules
UNION ALL SELECT 'FP-Growth-only', customer_unique_id, product_id FROM $rec_rules
UNION ALL SELECT 'CF-only', customer_unique_id, product_id FROM $rec_item_cf
UNION ALL SELECT 'Hybrid (RRF)', customer_unique_id, product_id FROM $rec_hybrid
UNION ALL SELECT 'Content-Based', customer_unique_id, product_id FROM $rec_content
UNION ALL SELECT 'Lifetime-ARM', customer_unique_id, product_id FROM $rec_lifetime_rules
UNION ALL SELECT 'Weighted-Blend', customer_unique_id, product_id FROM $rec_weighted_blend
UNION ALL SELECT 'Hybrid (Lifetime)', customer_unique_id, product_id FROM $rec_hybrid_lifetime
