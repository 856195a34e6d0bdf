-- The p-value is 1 less the power series of the lower incomplete gamma function.
WITH kept AS (
    SELECT segment, feature, round(value, 9) AS value FROM $tested_values
    QUALIFY count(*) OVER (PARTITION BY segment, feature) >= 5
), ranked AS (
    SELECT
        *, count(*) OVER (PARTITION BY feature, value) AS tied,
        rank() OVER (PARTITION BY feature ORDER BY value) + (tied - 1) / 2 AS mean_rank
    FROM kept
), samples AS (
    SELECT feature, count(*) AS size, sum(mean_rank) AS rank_sum, sum(tied * tied - 1) AS ties
    FROM ranked GROUP BY feature, segment
), tests AS (
    SELECT
        feature, sum(size)::BIGINT AS n, count(*)::INT AS k,
        (12 / (n * (n + 1)) * sum(rank_sum ** 2 / size) - 3 * (n + 1))
        / nullif(1 - sum(ties) / (n ** 3 - n), 0) AS h
    FROM samples GROUP BY feature
)
SELECT
    feature, feature = 'delivery_delay_days' AS held_out, n AS n_customers, k AS n_segments,
    h AS h_statistic,
    CASE WHEN h <= 0 THEN 1 WHEN h > 2000 THEN 0 ELSE abs(1 - list_sum([
        exp(((k - 1) / 2 + i) * ln(h / 2) - h / 2 - lgamma((k - 1) / 2 + i + 1))
        FOR i IN range(3000)
    ])) END AS p_value,
    p_value < 0.05 AS significant, greatest((h - k + 1) / (n - k), 0) AS eta_squared,
    CASE WHEN eta_squared > 0.14 THEN 'large' WHEN eta_squared > 0.06 THEN 'medium' ELSE 'small' END
    AS effect_size
FROM tests
WHERE k > 1 AND h IS NOT NULL
