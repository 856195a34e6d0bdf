SELECT
    customer_unique_id, row_number() OVER listing::INT AS rank, product_id, score,
    coalesce(n_lists, 0) AS n_lists
FROM (FROM $fused_lists SEMI JOIN $owned_products USING (customer_unique_id))
FULL JOIN $rec_most_popular p USING (customer_unique_id, product_id)
WINDOW listing AS (PARTITION BY customer_unique_id ORDER BY place NULLS LAST, p.rank)
QUALIFY row_number() OVER listing <= 10
