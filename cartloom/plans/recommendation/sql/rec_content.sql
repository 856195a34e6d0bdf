WITH scores AS (
    SELECT customer_unique_id, neighbor_id AS product_id, sum(similarity) AS score
    FROM $owned_products JOIN $content_neighbors USING (product_id)
    GROUP BY customer_unique_id, neighbor_id
), best AS (
    SELECT
        customer_unique_id,
        row_number() OVER (
            PARTITION BY customer_unique_id ORDER BY score DESC, product_id
        )::INT AS rank,
        product_id, score, false AS fallback
    FROM scores ANTI JOIN $owned_products USING (customer_unique_id, product_id)
    QUALIFY rank <= 10
)
FROM best
UNION ALL
SELECT customer_unique_id, rank, product_id, NULL, true
FROM $rec_most_popular ANTI JOIN best USING (customer_unique_id)
