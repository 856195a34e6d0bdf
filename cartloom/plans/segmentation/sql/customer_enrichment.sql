WITH sales AS (
    SELECT order_id, customer_id FROM raw_orders WHERE order_status = 'delivered'
), reviews AS (
    SELECT customer_id, avg(score) AS score
    FROM sales JOIN (
        SELECT order_id, avg(review_score) AS score
        FROM (SELECT DISTINCT * FROM raw_reviews) GROUP BY order_id
    ) USING (order_id)
    GROUP BY customer_id
), freight AS (
    SELECT customer_id, avg(freight_value::DOUBLE / nullif(price + freight_value, 0)::DOUBLE)
    AS share
    FROM sales JOIN (SELECT DISTINCT * FROM raw_order_items) USING (order_id)
    GROUP BY customer_id
), payments AS (
    SELECT customer_id, avg(most) AS installments
    FROM sales JOIN (
        SELECT order_id, max(payment_installments) AS most FROM raw_payments GROUP BY order_id
    ) USING (order_id)
    GROUP BY customer_id
)
SELECT
    f.*, coalesce(score, median(score) OVER ()) AS avg_review_score,
    coalesce(share, median(share) OVER ()) AS freight_share,
    coalesce(installments, 1) AS payment_installments
FROM $customer_features f
LEFT JOIN reviews USING (customer_id)
LEFT JOIN freight USING (customer_id)
LEFT JOIN payments USING (customer_id)
