WITH entries(category, other, n) AS (
    SELECT category_a, category_b, n_both FROM $category_similarity
    UNION SELECT category_b, category_a, n_both FROM $category_similarity
    UNION SELECT category, category, 0 FROM $order_categories
)
SELECT
    a.category AS category_a, b.category AS category_b,
    coalesce(sum(a.n * b.n) / nullif(sqrt(sum(a.n ** 2) * sum(b.n ** 2)), 0), 0) AS profile_cosine,
    count(*) FILTER (a.n > 0 AND b.n > 0) AS shared_neighbors,
    coalesce(shared_neighbors / nullif(count(*) FILTER (a.n + b.n > 0), 0), 0) AS neighbor_jaccard
FROM entries a JOIN entries b ON a.other = b.other AND a.category < b.category
GROUP BY a.category, b.category
