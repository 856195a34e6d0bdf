-- Every line of a delivered order, resent ones included.
SELECT
    order_id, order_item_id, customer_id, seller_id, product_id,
    order_purchase_timestamp::DATE AS orderdate, price, freight_value,
    price + freight_value AS total_item_value
FROM raw_order_items JOIN raw_orders USING (order_id)
WHERE order_status = 'delivered'
