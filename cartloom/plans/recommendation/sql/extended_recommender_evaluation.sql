SELECT
    system, avg(precision_at_10) AS precision_at_10, avg(recall_at_10) AS recall_at_10,
    avg(hit) AS hit_rate_at_10,
    (
        SELECT count(DISTINCT product_id)
        FROM $system_lists l SEMI JOIN $user_scores USING (customer_unique_id)
        WHERE l.system = s.system
    ) / if(count(hit) > 0, (SELECT count(*) FROM $product_popularity), NULL) AS coverage,
    count(hit) AS n_users
FROM $systems s LEFT JOIN $user_scores USING (system)
GROUP BY s.system
