WITH unscaled AS (
    SELECT
        customer_id, region, ln(1 + frequency) AS z_log_frequency,
        ln(1 + monetary) AS z_log_monetary, ln(1 + avg_basket_size) AS z_log_avg_basket_size,
        n_categories AS z_n_categories, avg_review_score AS z_avg_review_score,
        freight_share AS z_freight_share,
        ln(1 + payment_installments) AS z_log_payment_installments,
        if(region = 'Centro-Oeste', 1, 0) AS z_region_centro_oeste,
        if(region = 'Nordeste', 1, 0) AS z_region_nordeste,
        if(region = 'Norte', 1, 0) AS z_region_norte,
        if(region = 'Sudeste', 1, 0) AS z_region_sudeste,
        if(region = 'Sul', 1, 0) AS z_region_sul
    FROM $complete_customers
)
SELECT customer_id, region, if(
    stddev_pop(COLUMNS('z_')) OVER () < 1e-13,
    0,
    (COLUMNS('z_') - avg(COLUMNS('z_')) OVER ()) / stddev_pop(COLUMNS('z_')) OVER ()
)
FROM unscaled
