WITH long AS (
    FROM (FROM $scaled_customer_features WHERE region IS NOT NULL)
    UNPIVOT (value FOR feature IN (COLUMNS('z_')))
), centers AS (
    SELECT region, feature, avg(value) AS center FROM long GROUP BY ALL
), scatters AS (
    SELECT region, count(*) AS n_customers, avg(distance) AS scatter
    FROM (
        SELECT region, sqrt(sum((value - center) ** 2)) AS distance
        FROM long JOIN centers USING (region, feature) GROUP BY region, customer_id
    )
    GROUP BY region
), gaps AS (
    SELECT a.region AS segment, b.region AS rival, sqrt(sum((a.center - b.center) ** 2)) AS gap
    FROM centers a JOIN centers b ON a.feature = b.feature AND a.region <> b.region
    GROUP BY ALL
), worst AS (
    SELECT
        segment, own.n_customers, own.scatter, rival AS closest_rival,
        coalesce((own.scatter + other.scatter) / nullif(gap, 0), 0) AS worst_ratio
    FROM gaps JOIN scatters own ON own.region = segment JOIN scatters other ON other.region = rival
    QUALIFY row_number() OVER (PARTITION BY segment ORDER BY worst_ratio DESC, rival) = 1
)
SELECT *, avg(worst_ratio) OVER () AS davies_bouldin FROM worst
