WITH lines AS (
    SELECT * FROM $facts JOIN $product_groups USING (product_id) WHERE group_name IS NOT NULL
), pairs AS (
    SELECT
        least(a.group_name, b.group_name) AS group_a,
        greatest(a.group_name, b.group_name) AS group_b, count(*) AS cooccurs
    FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY cooccurs DESC, group_a, group_b)::INT AS rank, *
FROM pairs
QUALIFY rank <= 5
