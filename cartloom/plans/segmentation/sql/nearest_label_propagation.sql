WITH points AS (
    SELECT customer_id, region, [
        z_log_frequency, z_log_monetary, z_log_avg_basket_size, z_n_categories,
        z_avg_review_score, z_freight_share, z_log_payment_installments
    ] AS point
    FROM $scaled_customer_features
), pairs AS (
    SELECT
        a.customer_id, b.customer_id AS nearest_customer_id, b.region AS segment,
        list_distance(a.point, b.point) AS distance
    FROM points a JOIN points b ON a.region IS NULL AND b.region IS NOT NULL
)
SELECT * REPLACE (if(distance < 1e-9, 0, distance) AS distance)
FROM pairs
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY round(pairs.distance, 9), nearest_customer_id
) = 1
