WITH trials AS (
    SELECT
        min_support::DECIMAL(5, 4) AS min_support, min_confidence::DECIMAL(3, 2) AS min_confidence,
        (
            SELECT count(DISTINCT product_id) FROM $frequent_members
            WHERE n_product >= s.min_support
                * (SELECT count(DISTINCT order_id) FROM $frequent_members)
        ) + (
            SELECT count(*) // 2 FROM $product_pair_counts WHERE n_both >= s.min_support * n
        ) AS frequent_itemsets,
        count(n_both) AS n_rules, coalesce(avg(n_both * n / (n_a * n_b)), 0) AS average_lift
    FROM unnest([0.001, 0.0008, 0.0005, 0.0003, 0.0002]) s(min_support)
    JOIN unnest([0.05, 0.08, 0.10]) c(min_confidence) ON true
    LEFT JOIN $product_pair_counts ON n_both >= min_support * n AND n_both >= min_confidence * n_a
    GROUP BY s.min_support, c.min_confidence
)
SELECT *, row_number() OVER (
    ORDER BY n_rules BETWEEN 1 AND 300 DESC, n_rules DESC, round(average_lift, 9) DESC,
        min_support DESC, min_confidence
) = 1 AS selected
FROM trials
