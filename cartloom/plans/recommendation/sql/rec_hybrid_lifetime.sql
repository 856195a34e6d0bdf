-- Scores are compared in whole units of 1 / (61 * 62 * ... * 70).
WITH entries AS (
    SELECT 0 AS list, customer_unique_id, rank AS place, product_id
    FROM $rec_lifetime_rules WHERE source = 'rule'
    UNION ALL
    SELECT list, customer_unique_id, rank, product_id
    FROM $component_entries WHERE score IS NOT NULL
), fused AS (
    SELECT
        customer_unique_id, product_id, sum(1439561377475020800 // (60 + place)) AS units,
        min(list * 100 + place) AS met, sum(1 / (60 + place)) AS score, count(*)::INT AS n_lists
    FROM entries
    GROUP BY customer_unique_id, product_id
)
SELECT
    customer_unique_id, row_number() OVER listing::INT AS rank, product_id, score,
    coalesce(n_lists, 0) AS n_lists
FROM fused FULL JOIN $rec_most_popular p USING (customer_unique_id, product_id)
WINDOW listing AS (PARTITION BY customer_unique_id ORDER BY units DESC NULLS LAST, met, p.rank)
QUALIFY row_number() OVER listing <= 10
