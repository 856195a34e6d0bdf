SELECT
    s.region AS segment, count(DISTINCT order_id) AS baskets_before,
    coalesce(max(n), 0) AS baskets_after, count(DISTINCT product_id) FILTER (kept) AS products_kept,
    count(DISTINCT product_id) FILTER (kept AND n_product >= 0.0003 * n)
    + (SELECT count(*) // 2 FROM $segment_pair_counts p WHERE p.segment = s.region)
    AS frequent_itemsets,
    (SELECT count(*) FROM $segment_rule_mining r WHERE r.segment = s.region) AS n_rules,
    if(max(n) > 0, greatest(0.0003, 2 / max(n)), NULL) AS min_support
FROM (SELECT DISTINCT region FROM $customer_regions WHERE region IS NOT NULL) s
LEFT JOIN $segment_members m ON m.segment = s.region
GROUP BY s.region
