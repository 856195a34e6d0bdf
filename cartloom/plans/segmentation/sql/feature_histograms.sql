WITH long AS (
    FROM (SELECT COLUMNS(* EXCLUDE (customer_id, region))::DOUBLE FROM $complete_customers)
    UNPIVOT (value FOR feature IN (COLUMNS(*)))
), ranges AS (
    SELECT
        feature, median(value) AS median, if(min(value) = max(value), 0.5, 0) AS padding,
        min(value) - padding AS lo, max(value) + padding AS hi
    FROM long GROUP BY feature
), counts AS (
    SELECT feature, least(floor(50 * (value - lo) / (hi - lo) + 1e-9), 49) AS bin, count(*) AS n
    FROM long JOIN ranges USING (feature) GROUP BY ALL
)
SELECT
    feature, bin::INT AS bin, lo + bin * (hi - lo) / 50 AS lower_edge,
    lo + (bin + 1) * (hi - lo) / 50 AS upper_edge, coalesce(n, 0) AS n_customers, median
FROM (SELECT *, unnest(range(50)) AS bin FROM ranges) LEFT JOIN counts USING (feature, bin)
