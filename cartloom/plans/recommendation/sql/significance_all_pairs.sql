-- The p-value is the chi-square tail of z^2, by the series of the incomplete gamma function.
WITH differences AS (
    SELECT a.system AS system_a, b.system AS system_b, a.n_hits - b.n_hits AS d
    FROM $user_scores a JOIN $user_scores b USING (customer_unique_id)
    WHERE a.system < b.system AND 'Hybrid (Lifetime)' NOT IN (a.system, b.system)
), ranked AS (
    SELECT
        *, count(*) OVER (PARTITION BY system_a, system_b, abs(d)) AS tied,
        rank() OVER (PARTITION BY system_a, system_b, d = 0 ORDER BY abs(d)) + (tied - 1) / 2 AS r
    FROM differences
), tests AS (
    SELECT
        system_a, system_b, count(*) AS n_pairs, count(*) FILTER (d <> 0) AS n,
        avg(d) / 10 AS mean_diff, avg(sign(d)) AS cliffs_delta,
        least(sum(if(d > 0, r, 0)), sum(if(d < 0, r, 0))) AS w,
        n * (n + 1) * (2 * n + 1) / 24 - sum(if(d <> 0, tied * tied - 1, 0)) / 48 AS variance,
        (w - n * (n + 1) / 4) ** 2 / nullif(variance, 0) / 2 AS x
    FROM ranked GROUP BY system_a, system_b
)
SELECT
    system_a, system_b, n_pairs, n AS n_nonzero, mean_diff, cliffs_delta, w AS w_statistic,
    CASE WHEN coalesce(x, 0) = 0 THEN 1 WHEN x > 1000 THEN 0 ELSE abs(1 - list_sum([
        exp((0.5 + i) * ln(x) - x - lgamma(1.5 + i)) FOR i IN range(3000)
    ])) END AS wilcoxon_p
FROM tests
