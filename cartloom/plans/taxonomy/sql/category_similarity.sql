WITH sets AS (
    SELECT category, list(order_id) AS orders FROM $order_categories GROUP BY category
)
SELECT
    a.category AS category_a, b.category AS category_b, len(a.orders) AS n_a, len(b.orders) AS n_b,
    len(list_intersect(a.orders, b.orders)) AS n_both, n_both / sqrt(n_a * n_b) AS cosine,
    n_both / (n_a + n_b - n_both) AS jaccard
FROM sets a JOIN sets b ON a.category < b.category
