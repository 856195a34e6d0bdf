SELECT * REPLACE (monetary::DOUBLE AS monetary)
FROM $customer_enrichment
WHERE monetary > -1 AND payment_installments > -1 AND avg_review_score + freight_share IS NOT NULL
