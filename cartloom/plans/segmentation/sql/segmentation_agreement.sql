WITH users AS (
    SELECT
        first(region ORDER BY order_purchase_timestamp, order_id) AS first_label,
        last(region ORDER BY order_purchase_timestamp, order_id) AS last_label
    FROM raw_orders JOIN raw_customers USING (customer_id)
    JOIN $customer_regions USING (customer_id)
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
        AND customer_unique_id IS NOT NULL AND region IS NOT NULL
    GROUP BY customer_unique_id
    HAVING count(*) >= 2
), partners AS (
    SELECT
        first_label <> last_label AS moved, count(*) OVER () - 1 AS everyone,
        count(*) OVER (PARTITION BY first_label) - 1 AS by_first,
        count(*) OVER (PARTITION BY last_label) - 1 AS by_last,
        count(*) OVER (PARTITION BY first_label, last_label) - 1 AS by_both
    FROM users
), pairs AS (
    SELECT
        count(*) AS n_users, count(*) FILTER (moved) AS n_moved, sum(by_first) / 2 AS a,
        sum(by_last) / 2 AS b, sum(by_both) / 2 AS j, a * b / nullif(sum(everyone) / 2, 0) AS chance
    FROM partners
)
SELECT
    n_users, n_moved,
    if(n_users > 0, coalesce((j - chance) / nullif((a + b) / 2 - chance, 0), 1), NULL) AS ari
FROM pairs
