WITH rules(rule_set, segment, item) AS (
    SELECT 'product', NULL, antecedent FROM $product_rules
    UNION ALL SELECT 'segment', segment, query_item FROM $segment_rule_mining
    UNION ALL SELECT 'lifetime', NULL, antecedent FROM $lifetime_basket_rules
), counts AS (
    SELECT
        rule_set, count(item) AS n_rules, count(DISTINCT item) AS n_query_items,
        count(DISTINCT product_id) AS in_catalogue,
        (
            SELECT count(DISTINCT customer_unique_id)
            FROM $user_profiles u JOIN rules r ON r.item = last_product
            WHERE r.rule_set = sets.rule_set AND (r.segment IS NULL OR r.segment = u.segment)
        ) AS matched_users
    FROM unnest(['product', 'segment', 'lifetime']) sets(rule_set)
    LEFT JOIN rules USING (rule_set)
    LEFT JOIN $product_popularity ON product_id = item
    GROUP BY sets.rule_set
)
SELECT
    rule_set, n_rules, n_query_items,
    in_catalogue / (SELECT greatest(count(*), 1) FROM $product_popularity) AS catalog_share,
    matched_users,
    matched_users / (SELECT greatest(count(last_product), 1) FROM $user_profiles) AS user_share
FROM counts
