WITH scaled AS (
    SELECT *, score / max(score) OVER (PARTITION BY customer_unique_id, list) AS share
    FROM $component_entries WHERE score IS NOT NULL
), blended AS (
    SELECT customer_unique_id, product_id, sum(share / 3) AS score FROM scaled GROUP BY ALL
)
SELECT customer_unique_id, row_number() OVER listing::INT AS rank, product_id, score
FROM blended FULL JOIN $rec_most_popular p USING (customer_unique_id, product_id)
WINDOW listing AS (
    PARTITION BY customer_unique_id
    ORDER BY round(score, 9) DESC NULLS LAST, if(score IS NULL, p.rank, 0), product_id
)
QUALIFY row_number() OVER listing <= 10
