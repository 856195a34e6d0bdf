-- Scores are compared in whole units of 1 / (61 * 62 * ... * 70).
SELECT
    customer_unique_id,
    row_number() OVER (
        PARTITION BY customer_unique_id
        ORDER BY sum(1439561377475020800 // (60 + e.rank)) DESC, min(list * 100 + e.rank)
    )::INT AS place,
    product_id, sum(1 / (60 + e.rank)) AS score, count(*)::INT AS n_lists,
    string_agg(['Segment Rules', 'Item-CF', 'Content Fallback'][list], ', ' ORDER BY list)
    AS sources
FROM $component_entries e
GROUP BY customer_unique_id, product_id
QUALIFY place <= 10
