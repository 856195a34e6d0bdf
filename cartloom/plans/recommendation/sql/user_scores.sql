-- Hits of all recommenders for every evaluated user.
WITH actual AS (
    SELECT customer_unique_id, list(DISTINCT product_id) AS bought
    FROM $interaction_split WHERE evaluated AND split = 'test' GROUP BY ALL
)
SELECT
    customer_unique_id, system, count(product_id)::INT AS n_recommended,
    len(bought)::INT AS n_actual,
    (count(*) FILTER (list_contains(bought, product_id)))::INT AS n_hits,
    n_hits / 10 AS precision_at_10, n_hits / n_actual AS recall_at_10, (n_hits > 0)::INT AS hit
FROM actual JOIN $systems ON true LEFT JOIN $system_lists USING (system, customer_unique_id)
GROUP BY customer_unique_id, system, bought
