WITH members AS (
    SELECT DISTINCT customer_unique_id, product_id
    FROM $known_facts JOIN raw_customers USING (customer_id)
    WHERE product_id IS NOT NULL AND customer_unique_id IS NOT NULL
), frequent AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n_product
    FROM members QUALIFY n_product >= 50
), kept AS (
    SELECT *, count(DISTINCT customer_unique_id) OVER () AS n FROM frequent
), rules AS (
    SELECT
        a.product_id AS antecedent, b.product_id AS consequent, count(*) AS n_users,
        count(*) / a.n AS support, count(*) / a.n_product AS confidence,
        count(*) * a.n / (a.n_product * b.n_product) AS lift
    FROM kept a JOIN kept b USING (customer_unique_id)
    WHERE a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.n, a.n_product, b.n_product
    HAVING count(*) >= greatest(0.0003 * a.n, 0.05 * a.n_product)
)
SELECT
    antecedent, consequent,
    row_number() OVER (
        PARTITION BY antecedent ORDER BY lift DESC, confidence DESC, consequent
    )::INT AS rank,
    n_users, support, confidence, lift
FROM rules
