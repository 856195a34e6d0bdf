WITH buyers(identity, n_orders) AS (
    SELECT 'account', count(DISTINCT order_id)
    FROM $facts JOIN raw_customers USING (customer_id) GROUP BY customer_id
    UNION ALL
    SELECT 'person', count(DISTINCT order_id)
    FROM $facts JOIN raw_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
)
SELECT
    identity, count(*) AS n_buyers, count(*) FILTER (n_orders = 1) AS one_time_buyers,
    one_time_buyers / n_buyers AS one_time_share, max(n_orders) AS most_orders
FROM buyers
GROUP BY identity
