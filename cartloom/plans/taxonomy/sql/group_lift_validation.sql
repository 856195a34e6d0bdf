WITH pairs AS (
    SELECT
        a.category_group_id = b.category_group_id AS same_group,
        n_both * (SELECT count(DISTINCT order_id) FROM $order_categories) / (n_a * n_b) AS lift
    FROM $category_similarity
    JOIN category_mapping a ON a.product_category_name = category_a
    JOIN category_mapping b ON b.product_category_name = category_b
    WHERE n_both > 0
)
SELECT
    count(*) FILTER (same_group) AS within_pairs, count(*) FILTER (NOT same_group) AS cross_pairs,
    coalesce(avg(lift) FILTER (same_group), 0) AS within_lift,
    coalesce(avg(lift) FILTER (NOT same_group), 0) AS cross_lift,
    within_lift / nullif(cross_lift, 0) AS ratio,
    if(cross_lift = 0 OR ratio >= 1.5, 'PASS', 'FAIL') AS verdict
FROM pairs
