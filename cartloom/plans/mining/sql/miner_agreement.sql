SELECT
    antecedent, consequent, n_both / n AS support, n_both / n_a AS confidence,
    n_both * n / (n_a * n_b) AS lift, 3 AS n_miners, 'FP-Growth' AS algorithm
FROM $product_pair_counts
WHERE n_both >= 0.0003 * n AND n_both >= 0.05 * n_a
