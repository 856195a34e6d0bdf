-- The product rules and the category rules of every condition, with all interest measures.
WITH counts AS (
    SELECT 'category' AS basket_type, * FROM $group_pair_counts
    WHERE n_both >= 0.0001 * n AND n_both >= 0.05 * n_a AND (condition = 'all' OR n >= 100)
    UNION ALL
    SELECT 'product', 'all', p.* FROM $product_pair_counts p JOIN $product_threshold_trials
    ON selected AND n_both >= min_support * n AND n_both >= min_confidence * n_a
), shares AS (
    SELECT *, n_a / n AS a, n_b / n AS b, n_both / n AS s, n_both / n_a AS c FROM counts
)
SELECT
    basket_type, condition, n AS n_baskets, antecedent, consequent, a AS antecedent_support,
    b AS consequent_support, s AS support, c AS confidence, n_both * n / (n_a * n_b) AS lift,
    1::DOUBLE AS representativity, s - a * b AS leverage, (1 - b) / nullif(1 - c, 0) AS conviction,
    coalesce((s - a * b) / nullif(greatest(s * (1 - a), a * (b - s)), 0), 0) AS zhangs_metric,
    s / (a + b - s) AS jaccard, coalesce((c - b) / nullif(1 - b, 0), 0) AS certainty,
    (s / a + s / b) / 2 AS kulczynski
FROM shares
