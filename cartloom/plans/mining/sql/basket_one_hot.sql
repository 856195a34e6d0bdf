SELECT order_id, n_columns, list(number ORDER BY number) AS indices
FROM (
    SELECT
        order_id, (count(DISTINCT product_id) OVER ())::INT AS n_columns,
        (dense_rank() OVER (ORDER BY product_id) - 1)::INT AS number
    FROM $frequent_members
)
GROUP BY ALL
