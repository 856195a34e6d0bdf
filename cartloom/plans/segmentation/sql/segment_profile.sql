WITH states AS (
    SELECT region, customer_state, count(*) AS n
    FROM $complete_customers JOIN raw_customers USING (customer_id) GROUP BY ALL
), profiles AS (
    SELECT
        region AS segment, count(*) AS n_customers,
        100 * count(*) / sum(count(*)) OVER () AS pct_customers, avg(frequency) AS frequency_mean,
        avg(monetary) AS monetary_mean, median(monetary) AS monetary_median,
        avg(avg_basket_size) AS basket_mean, avg(n_categories) AS n_cat_mean,
        avg(avg_review_score) AS review_mean, avg(freight_share) AS freight_mean,
        avg(payment_installments) AS installments_mean,
        (
            SELECT first(customer_state ORDER BY n DESC, customer_state)
            FROM states WHERE states.region = c.region
        ) AS top_state
    FROM $complete_customers c
    WHERE region IS NOT NULL
    GROUP BY region
)
SELECT * EXCLUDE (frequency_scaled) FROM (
    SELECT
        *,
        (COLUMNS('(.*)_mean') - min(COLUMNS('(.*)_mean')) OVER ())
        / (max(COLUMNS('(.*)_mean')) OVER () - min(COLUMNS('(.*)_mean')) OVER () + 1e-9)
        AS "\1_scaled"
    FROM profiles
)
