-- Scores are compared in whole units of 1 / (61 * 62 * ... * 70).
WITH entries AS (
    SELECT 1 AS list, antecedent AS seed_id, consequent AS product_id, row_number() OVER (
        PARTITION BY antecedent ORDER BY lift DESC, confidence DESC, consequent
    ) AS place
    FROM $product_rules
    UNION ALL
    SELECT 2, product_id, neighbor_id, rank FROM $item_neighbors
    UNION ALL
    SELECT 3, product_id, neighbor_id, row_number() OVER (
        PARTITION BY product_id ORDER BY similarity DESC, neighbor_id
    )
    FROM $content_neighbors
)
SELECT
    seed_id,
    row_number() OVER (
        PARTITION BY seed_id
        ORDER BY sum(1439561377475020800 // (60 + place)) DESC, min(list * 100 + place)
    )::INT AS rank,
    product_id, sum(1 / (60 + place)) AS score, count(*)::INT AS n_lists
FROM entries
WHERE place <= 10 AND seed_id IN (SELECT product_id FROM $product_popularity)
GROUP BY seed_id, product_id
QUALIFY rank <= 10
