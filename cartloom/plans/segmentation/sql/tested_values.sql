-- The four tested features of every customer with a segment and a delivery delay.
FROM (
    SELECT region AS segment, delivery_delay_days, avg_review_score, freight_share,
        payment_installments
    FROM $complete_customers JOIN $delivery_delay USING (customer_id)
    WHERE region IS NOT NULL
) UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (segment))))
