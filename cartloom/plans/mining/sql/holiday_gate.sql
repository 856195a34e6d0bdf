-- The p-value is 1 less the power series of the lower incomplete gamma function.
WITH sides AS (
    SELECT is_holiday, sum(n_baskets) AS in_side FROM $holiday_category_mix GROUP BY ALL
), groups AS (
    SELECT category_group, sum(n_baskets) AS in_group, count(*) OVER () - 1 AS dof
    FROM $holiday_category_mix GROUP BY category_group
), cells AS (
    SELECT
        dof, coalesce(n_baskets, 0) AS observed, in_side * in_group / sum(n_baskets) OVER ()
        AS expected
    FROM sides JOIN groups ON dof > 0 AND (SELECT count(*) FROM sides) = 2
    LEFT JOIN $holiday_category_mix USING (is_holiday, category_group)
), test AS (
    SELECT
        sum(greatest(abs(observed - expected) - if(dof = 1, 0.5, 0), 0) ** 2 / expected)
        AS chi_square,
        max(dof)::INT AS dof
    FROM cells
), baskets AS (
    SELECT
        count(*) FILTER (is_holiday) AS holiday_baskets,
        count(*) FILTER (NOT is_holiday) AS nonholiday_baskets
    FROM $category_baskets JOIN $orders_with_holiday USING (order_id)
)
SELECT
    *,
    CASE WHEN chi_square = 0 THEN 1 WHEN chi_square > 2000 THEN 0 ELSE abs(1 - list_sum([
        exp((dof / 2 + i) * ln(chi_square / 2) - chi_square / 2 - lgamma(dof / 2 + i + 1))
        FOR i IN range(3000)
    ])) END AS p_value,
    if(holiday_baskets >= 5000 AND p_value < 0.05, 'holiday', 'seasonal') AS decision
FROM baskets POSITIONAL JOIN test
