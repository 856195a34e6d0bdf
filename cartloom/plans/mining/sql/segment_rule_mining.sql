SELECT
    segment, query_item, recommended_item,
    row_number() OVER (
        PARTITION BY segment, query_item
        ORDER BY n_both * n / (n_a * n_b) DESC, n_both / n_a DESC, recommended_item
    )::INT AS rank,
    n_both / n AS support, n_both / n_a AS confidence, n_both * n / (n_a * n_b) AS lift
FROM $segment_pair_counts
WHERE n_both >= 0.05 * n_a
