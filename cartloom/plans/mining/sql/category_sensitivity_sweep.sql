SELECT
    min_support::DECIMAL(5, 4) AS min_support, min_confidence::DECIMAL(3, 2) AS min_confidence,
    count(n_both) AS n_rules, coalesce(avg(n_both * n / (n_a * n_b)), 0) AS average_lift
FROM unnest([0.0001, 0.0005, 0.001, 0.005, 0.01, 0.02]) s(min_support)
JOIN unnest([0.05, 0.1, 0.3, 0.5, 0.7]) c(min_confidence) ON true
LEFT JOIN $group_pair_counts
    ON condition = 'all' AND n_both >= min_support * n AND n_both >= min_confidence * n_a
GROUP BY s.min_support, c.min_confidence
