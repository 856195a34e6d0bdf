WITH prices AS (
    SELECT product_id, sum(price * 100)::BIGINT / (100 * count(*)) AS avg_price
    FROM $known_facts WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY product_id
)
SELECT
    *, row_number() OVER (ORDER BY avg_price, product_id) AS price_rank,
    greatest(0, ceil(5 * (price_rank - 1) / nullif(count(*) OVER () - 1, 0)) - 1)::INT
    AS price_bucket
FROM prices
