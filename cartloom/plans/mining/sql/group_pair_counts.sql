-- Every ordered pair of category groups that share an order, under every calendar condition.
WITH members AS (
    SELECT 'all' AS condition, * FROM $order_groups
    UNION ALL
    SELECT
        unnest([
            season, if(is_holiday, 'holiday', 'non_holiday'), if(month(orderdate) > 9, 'q4', 'rest'),
            -- The peak begins once the latest Friday is November's 23rd or later.
            if(
                orderdate - ((isodow(orderdate) + 2) % 7)::INT >= make_date(year(orderdate), 11, 23)
                AND orderdate <= make_date(year(orderdate), 12, 25),
                'peak', 'off_peak'
            )
        ]),
        order_id, group_name
    FROM $order_groups JOIN $orders_with_holiday USING (order_id)
), counted AS (
    SELECT
        *, count(*) OVER (PARTITION BY condition, group_name) AS n_group,
        count(DISTINCT order_id) OVER (PARTITION BY condition) AS n
    FROM members
)
SELECT
    condition, a.group_name AS antecedent, b.group_name AS consequent, a.n_group AS n_a,
    b.n_group AS n_b, a.n, count(*) AS n_both
FROM counted a JOIN counted b USING (condition, order_id)
WHERE a.group_name <> b.group_name
GROUP BY ALL
