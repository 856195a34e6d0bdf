SELECT customer_id, count(*) AS n_orders, avg(seconds / 86400) AS delivery_delay_days
FROM (
    SELECT *, epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date) AS seconds
    FROM raw_orders
)
WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND seconds IS NOT NULL
GROUP BY customer_id
