-- The exact counts that approx_matrix_dimensions estimates.
SELECT
    if(grouping(month) = 1, 'all', month) AS period, count(*) AS n_interactions,
    count(DISTINCT customer_unique_id) AS n_users, count(DISTINCT product_id) AS n_products
FROM (SELECT *, strftime(orderdate, '%Y-%m') AS month FROM $facts)
LEFT JOIN raw_customers USING (customer_id)
GROUP BY ROLLUP (month)
HAVING period IS NOT NULL
