"""Exact quantiles and derived summaries, computed without sorting or collecting the full data.

Spark's exact ``percentile`` holds every distinct value of a group in one task. To avoid that, a
first pass brackets each quantile using a sketch with bounded rank error. A second pass snaps all
values outside the brackets to a bracket edge, which preserves the ranks inside the brackets and
leaves few distinct values to select from.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.numbers import TIE_TOLERANCE
from cartloom.operators.frames import group_key, unpivot_features
from cartloom.operators.ranking import running_total
from cartloom.sources.scratch import materialize, materialize_measured

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
MEDIAN = {"median": 0.5}

SKETCH_ACCURACY = 2000
# Bracket half-width as a fraction of the group size: three times the sketch's worst-case error.
BRACKET_MARGIN = 3 / SKETCH_ACCURACY
# Use distributed ranking if the brackets may contain more distinct values than this.
MAX_VALUES_PER_TASK = 1_000_000


def summarize_by_group(
    df: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute per-group summary statistics for the ``value`` column, ignoring nulls.

    Returns ``group_cols``, ``n``, ``mean``, the sample ``std``, ``minimum``, one column per entry
    of ``quantiles`` (linearly interpolated between the two nearest values) and ``maximum``.
    """
    values = df.select(
        group_key(group_cols).alias("key"), F.col("value").cast("double")
    ).dropna()
    edge_quantiles = [
        min(max(quantile + sign * BRACKET_MARGIN, 0.0), 1.0)
        for quantile in sorted(quantiles.values())
        for sign in (-1, 1)
    ]
    stats = values.groupBy("key").agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        F.percentile_approx("value", edge_quantiles, SKETCH_ACCURACY).alias("edges"),
    )
    stats, metrics = materialize_measured(stats, largest=F.max("n"))
    counts = (
        values.join(stats.select("key", "n", "edges"), "key")
        .groupBy("key", _snap_to_brackets(len(quantiles)).alias("value"))
        .agg(F.count("*").alias("copies"))
    )
    max_bracket_values = (metrics["largest"] or 0) * 3 * BRACKET_MARGIN * len(quantiles)
    quantile_fn = (
        _local_quantiles
        if max_bracket_values <= MAX_VALUES_PER_TASK
        else _distributed_quantiles
    )
    return stats.join(quantile_fn(counts, quantiles), "key").select(
        *(f"key.{name}" for name in group_cols),
        "n",
        "mean",
        "std",
        "minimum",
        *quantiles,
        "maximum",
    )


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None for a column with no values."""
    summary = summarize_by_group(unpivot_features(df, columns), ["feature"], MEDIAN)
    return dict.fromkeys(columns) | dict(summary.select("feature", "median").collect())


def box_plots(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of ``value`` per group (Tukey's fences)."""
    quartiles = materialize(
        summarize_by_group(df, group_cols).select(*group_cols, "n", *QUARTILES)
    )
    value = F.col("value")
    fence_offset = 1.5 * (F.col("q75") - F.col("q25")) + TIE_TOLERANCE
    is_inlier = value.between(F.col("q25") - fence_offset, F.col("q75") + fence_offset)
    return (
        df.join(quartiles, list(group_cols))
        .groupBy(*quartiles.columns)
        .agg(
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.count_if(~is_inlier).alias("n_outliers"),
        )
    )


def histograms(df: DataFrame, group_cols: Sequence[str], n_bins: int) -> DataFrame:
    """Compute each group's median and equal-width histogram of ``value``, including empty bins."""
    padding = F.when(F.col("minimum") == F.col("maximum"), 0.5).otherwise(0.0)
    low = F.col("minimum") - padding
    high = F.col("maximum") + padding
    summary = summarize_by_group(df, group_cols, MEDIAN).withColumns(
        {"low": low, "span": high - low}
    )
    ranges = materialize(summary.select(*group_cols, "median", "low", "span"))

    bin_index = F.floor(
        n_bins * (F.col("value") - F.col("low")) / F.col("span") + TIE_TOLERANCE
    )
    counts = (
        df.dropna(subset="value")
        .join(ranges, list(group_cols))
        .groupBy(
            *group_cols, F.least(bin_index, F.lit(n_bins - 1)).cast("int").alias("bin")
        )
        .count()
    )
    all_bins = ranges.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1)))
    )
    return all_bins.join(counts, [*group_cols, "bin"], "left").select(
        *group_cols,
        "bin",
        (F.col("low") + F.col("bin") * F.col("span") / n_bins).alias("lower_edge"),
        (F.col("low") + (F.col("bin") + 1) * F.col("span") / n_bins).alias(
            "upper_edge"
        ),
        F.coalesce("count", F.lit(0)).alias("n"),
        "median",
    )


def _snap_to_brackets(n_brackets: int) -> Column:
    """Snap a ``value`` outside the brackets to the next higher edge, or the last edge if none.

    Small groups are left unchanged because a bracket could miss one of the two values needed for
    interpolation.
    """
    value, edges = F.col("value"), F.col("edges")
    snapped = F.when(F.col("n") <= 2 * SKETCH_ACCURACY, value)
    for lower_idx in range(0, 2 * n_brackets, 2):
        snapped = snapped.when(
            value <= edges[lower_idx + 1], F.greatest(value, edges[lower_idx])
        )
    return snapped.otherwise(edges[2 * n_brackets - 1])


def _local_quantiles(counts: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    percentiles = F.percentile("value", list(quantiles.values()), F.col("copies"))
    return counts.groupBy("key").agg(
        *(percentiles[i].alias(name) for i, name in enumerate(quantiles))
    )


def _distributed_quantiles(
    counts: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    def interpolate(quantile: float) -> Column:
        position = quantile * (F.col("total") - 1)
        lower = F.max(F.when(F.col("before") <= F.floor(position), F.col("value")))
        upper = F.max(F.when(F.col("before") <= F.ceil(position), F.col("value")))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    cumulative_counts = running_total(counts, "copies", ["value"], ["key"])
    return cumulative_counts.groupBy("key").agg(
        *(interpolate(quantile).alias(name) for name, quantile in quantiles.items())
    )
