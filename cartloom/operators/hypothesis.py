"""Hypothesis tests and agreement indices, computed from frequency tables rather than from rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.distributions import chi_square_tail, two_sided_normal_tail
from cartloom.functions.numbers import rounded_sort_key
from cartloom.operators.ranking import running_total

SIGNIFICANCE_LEVEL = 0.05


def chi_square_independence(
    cells: DataFrame, row: str, column: str, count_col: str
) -> DataFrame:
    """Run Pearson's chi-square test on a contingency table with one row per non-empty cell.

    Returns one row of ``chi_square``, ``dof`` and ``p_value``, all null unless the table is at
    least 2x2. Yates's correction applies at one degree of freedom. Empty cells can be omitted:
    the statistic is N * (sum of observed^2 / (row total * column total) - 1).
    """
    observed = F.col(count_col).cast("double")
    marginals = cells.select(
        row,
        column,
        observed.alias("observed"),
        F.sum(observed).over(Window.partitionBy(row)).alias("in_row"),
        F.sum(observed).over(Window.partitionBy(column)).alias("in_column"),
    )
    summary = marginals.agg(
        F.sum("observed").alias("n"),
        F.sum(F.expr("observed * observed / (in_row * in_column)")).alias(
            "concentration"
        ),
        ((F.count_distinct(row) - 1) * (F.count_distinct(column) - 1))
        .cast("int")
        .alias("dof"),
        F.max(F.struct("observed", "in_row", "in_column")).alias("cell"),
    ).select("n", "concentration", "dof", "cell.*")

    # In a 2x2 table, |observed - expected| is the same for all cells, so any cell can be used.
    corrected = F.expr(
        "pow(greatest(abs(observed - in_row * in_column / n) - 0.5, 0), 2) * pow(n, 3)"
        " / (in_row * (n - in_row) * in_column * (n - in_column))"
    )
    uncorrected = F.greatest(F.col("n") * (F.col("concentration") - 1), F.lit(0.0))
    dof = F.when((F.col("dof") > 0) & (F.col("n") > 0), F.col("dof"))
    statistic = summary.select(
        F.when(dof == 1, corrected).when(dof > 1, uncorrected).alias("chi_square"),
        dof.alias("dof"),
    )
    return statistic.withColumn(
        "p_value", chi_square_tail(F.col("chi_square"), F.col("dof"))
    )


def kruskal_wallis(df: DataFrame, by: Sequence[str], sample_col: str) -> DataFrame:
    """Test per group whether ``value`` has the same distribution across ``sample_col`` values.

    Returns ``by``, ``n``, ``n_samples``, the tie-corrected ``h_statistic``, ``p_value`` and
    ``eta_squared``. Groups with a single sample, or in which all values are tied, are omitted.
    """
    sample_counts = F.collect_list(
        F.struct(F.col(sample_col).alias("sample"), "count")
    ).alias("shares")
    value_counts = (
        df.dropna(subset="value")
        .groupBy(*by, rounded_sort_key(F.col("value")).alias("value"), sample_col)
        .count()
        .groupBy(*by, "value")
        .agg(F.sum("count").alias("tied"), sample_counts)
    )
    # H is n - 1 times the between-sample fraction of the rank variance. Centering the ranks
    # avoids subtracting two very large sums.
    centered_rank = F.col("before") + (F.col("tied") - F.col("total")) / 2
    sample_stats = (
        running_total(value_counts, "tied", ["value"], by)
        .select(*by, centered_rank.alias("offset"), F.inline("shares"))
        .groupBy(*by, "sample")
        .agg(
            F.sum("count").alias("size"),
            F.sum(F.col("count") * F.col("offset")).alias("offsets"),
            F.sum(F.col("count") * F.col("offset") ** 2).alias("squares"),
        )
    )
    ss_between = F.sum(F.col("offsets") ** 2 / F.col("size"))
    results = sample_stats.groupBy(*by).agg(
        F.sum("size").alias("n"),
        F.count("*").cast("int").alias("n_samples"),
        F.try_divide((F.sum("size") - 1) * ss_between, F.sum("squares")).alias(
            "h_statistic"
        ),
    )
    h, k = F.col("h_statistic"), F.col("n_samples")
    return results.where((k > 1) & h.isNotNull()).withColumns(
        {
            "p_value": chi_square_tail(h, k - 1),
            "eta_squared": F.greatest(
                F.try_divide(h - k + 1, F.col("n") - k), F.lit(0.0)
            ),
        }
    )


def signed_rank_tests(frequencies: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run Wilcoxon's signed-rank test per group from a ``count`` per low-cardinality ``difference``.

    Returns ``by``, ``n_pairs``, ``n_nonzero``, ``mean_diff``, ``cliffs_delta``, ``rank_biserial``,
    ``w_statistic`` and ``wilcoxon_p``. The two-sided p-value uses the normal approximation, with
    zeros dropped, tie correction and no continuity correction.
    """
    difference = F.col("difference")
    count = F.col("count")
    n_nonzero = F.when(difference != 0, count).otherwise(0)
    cumulative_count = F.sum(n_nonzero).over(
        Window.partitionBy(*by).orderBy(F.abs(difference))
    )
    n_tied = F.sum(n_nonzero).over(Window.partitionBy(*by, F.abs(difference)))
    ranked = frequencies.withColumn("rank", cumulative_count - (n_tied - 1) / 2)

    signed_rank_sum = F.sum(F.signum(difference) * count * F.col("rank"))
    rank_sum = F.sum(n_nonzero * F.col("rank"))
    z = F.try_divide(signed_rank_sum, F.sqrt(F.sum(n_nonzero * F.col("rank") ** 2)))
    results = ranked.groupBy(*by).agg(
        F.sum(count).alias("n_pairs"),
        F.sum(n_nonzero).alias("n_nonzero"),
        (F.sum(count * difference).cast("double") / F.sum(count)).alias("mean_diff"),
        (F.sum(count * F.signum(difference)) / F.sum(count)).alias("cliffs_delta"),
        F.coalesce(F.try_divide(signed_rank_sum, rank_sum), F.lit(0.0)).alias(
            "rank_biserial"
        ),
        ((rank_sum - F.abs(signed_rank_sum)) / 2).alias("w_statistic"),
        F.coalesce(z, F.lit(0.0)).alias("z"),
    )
    return results.withColumn("wilcoxon_p", two_sided_normal_tail(F.col("z"))).drop("z")


def bootstrap_intervals(
    frequencies: DataFrame,
    by: Sequence[str],
    seed: int,
    n_resamples: int = 1000,
    confidence: float = 1 - SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Bootstrap a percentile interval (``ci_low``, ``ci_high``) for each group's mean ``difference``.

    Sampling n rows with replacement is one multinomial draw over the frequency table, so the cost
    doesn't depend on n.
    """

    @F.pandas_udf("ci_low double, ci_high double")
    def compute_ci(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        bounds = []
        for value, count in zip(values, counts, strict=True):
            n = count.sum()
            means = (
                np.random.default_rng(seed).multinomial(n, count / n, n_resamples)
                @ value
                / n
            )
            bounds.append(
                np.quantile(means, [(1 - confidence) / 2, (1 + confidence) / 2])
            )
        return pd.DataFrame(bounds, columns=["ci_low", "ci_high"])

    entry = F.struct(F.col("difference").cast("double").alias("value"), "count")
    tables = frequencies.groupBy(*by).agg(
        F.sort_array(F.collect_list(entry)).alias("table")
    )
    return tables.select(
        *by, compute_ci("table.value", "table.count").alias("interval")
    ).select(*by, "interval.*")


def adjusted_rand_index(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the adjusted Rand index per group from the ``count`` per ``label_a``, ``label_b``.

    Returns ``by``, ``n``, ``n_different`` (rows whose two labels differ) and ``ari``, which is 1
    when chance agreement is already perfect and null for empty input. Pair counts use decimals
    because they overflow 64-bit integers at a few billion rows.
    """
    level, size = F.col("level"), F.col("size")
    labels = ["label_a", "label_b"]
    marginals = cells.groupingSets(
        [[*by, *labels], [*by, "label_a"], [*by, "label_b"]], *by, *labels
    ).agg(
        (2 * F.grouping("label_a") + F.grouping("label_b")).alias("level"),
        F.sum("count").alias("size"),
    )

    def count_ordered_pairs(n: Column) -> Column:
        return n.cast("decimal(18,0)") * (n - 1).cast("decimal(18,0)")

    def sum_if(value: Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    counts = marginals.groupBy(*by).agg(
        sum_if(size, level == 0).alias("n"),
        sum_if(size, (level == 0) & (F.col("label_a") != F.col("label_b"))).alias(
            "n_different"
        ),
        *(
            sum_if(count_ordered_pairs(size), level == grouping_id).alias(name)
            for grouping_id, name in enumerate(["in_both", "in_a", "in_b"])
        ),
    )
    n, in_both, in_a, in_b = map(F.col, ("n", "in_both", "in_a", "in_b"))
    between_a, between_b = (
        (count_ordered_pairs(n) - side).cast("double") for side in (in_a, in_b)
    )
    disagreement = (in_a + in_b - 2 * in_both).cast("double") * count_ordered_pairs(n)
    disagreement_ratio = F.try_divide(disagreement, between_b * in_a + between_a * in_b)
    ari = F.when(n > 0, 1 - F.coalesce(disagreement_ratio, F.lit(0.0)))
    return counts.select(*by, n, "n_different", ari.alias("ari"))
