WITH boxes AS (
    SELECT
        segment, feature, count(*) AS n, quantile_cont(value, 0.25) AS q25,
        quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75
    FROM $tested_values GROUP BY ALL
), marked AS (
    SELECT *, greatest(q25 - value, value - q75) - 1.5 * (q75 - q25) > 1e-9 AS outlier
    FROM $tested_values JOIN boxes USING (segment, feature)
)
SELECT
    segment, feature, n, q25, median, q75, min(value) FILTER (NOT outlier) AS whisker_low,
    max(value) FILTER (NOT outlier) AS whisker_high, count(*) FILTER (outlier) AS n_outliers
FROM marked
GROUP BY ALL
