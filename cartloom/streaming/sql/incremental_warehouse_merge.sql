SELECT
    customer_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_facts,
    sum(price + freight_value)::DECIMAL(21, 2) AS monetary,
    date_trunc('quarter', min(greatest(i.received_at, o.received_at)))::DATE AS first_batch,
    date_trunc('quarter', max(greatest(i.received_at, o.received_at)))::DATE AS last_batch
FROM (SELECT DISTINCT * FROM raw_order_items) i JOIN raw_orders o USING (order_id)
WHERE order_status = 'delivered' AND coalesce(freight_value, 0) >= 0 AND customer_id IS NOT NULL
GROUP BY customer_id
