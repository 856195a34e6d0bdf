SELECT
    coalesce(sum(n), 0)::BIGINT AS n_lines, count(*) AS n_orders,
    count(*) FILTER (n = 1) AS single_line_orders, count(*) FILTER (n > 1) AS multi_line_orders,
    avg((n = 1)::INT) AS single_line_share
FROM (
    SELECT count(*) AS n
    FROM (SELECT DISTINCT * FROM raw_order_items)
    GROUP BY regexp_replace(order_id, '\A[\s\p{Z}]+|[\s\p{Z}]+\z', '', 'g')
)
