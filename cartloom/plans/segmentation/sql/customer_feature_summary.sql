SELECT
    feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS minimum, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q75, max(value) AS maximum
FROM (
    SELECT COLUMNS(* EXCLUDE (customer_id, region))::DOUBLE FROM $customer_enrichment
    UNION ALL BY NAME SELECT NULL AS frequency
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
GROUP BY feature
