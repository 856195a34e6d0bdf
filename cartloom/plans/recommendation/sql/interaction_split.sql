WITH halves AS (
    SELECT
        order_id, order_item_id, customer_id, customer_unique_id, product_id, orderdate,
        if(orderdate < DATE '2018-04-01', 'train', 'test') AS split
    FROM $facts LEFT JOIN raw_customers USING (customer_id)
    WHERE product_id IS NOT NULL AND orderdate IS NOT NULL
)
SELECT
    *,
    customer_unique_id IS NOT NULL
    AND count(DISTINCT split) OVER (PARTITION BY customer_unique_id) = 2 AS evaluated
FROM halves
