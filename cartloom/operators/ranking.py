"""Ranking, running totals and top-N selection that do not require a group to fit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.operators.frames import get_parallelism, group_key
from cartloom.sources.scratch import materialize

Ordering = Sequence[Column | str]

# Approximate maximum number of partitions whose top-N results are merged by one task.
MAX_FAN_IN = 500

_GROUP_PARTITION_KEYS = ["_group", "_slice"]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    For n < 1000, Spark applies the limit to each input partition before the shuffle, so a skewed
    group shuffles at most n rows per partition.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def top_n_per_large_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering, n: int
) -> DataFrame:
    """Apply :func:`top_n_per_group` to a few large groups that each span all partitions.

    On a large cluster, per-partition results are merged in two stages. ``order_by`` must not
    produce ties.
    """
    n_buckets = get_parallelism(df.sparkSession) // MAX_FAN_IN
    if n_buckets > 1:
        bucketed = df.withColumn("_lane", F.spark_partition_id() % n_buckets)
        df = top_n_per_group(bucketed, [*group_cols, "_lane"], order_by, n).select(
            *df.columns
        )
    return top_n_per_group(df, group_cols, order_by, n)


def global_top_n(df: DataFrame, order_by: Ordering, n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``rank``. ``order_by`` must be ascending."""
    entries = F.collect_list(
        F.struct(F.struct(*order_by), F.struct(*df.columns).alias("row"))
    )
    top_rows = (
        df.orderBy(*order_by).limit(n).agg(F.sort_array(entries).alias("entries"))
    )
    numbered = top_rows.select(F.posexplode("entries"))
    return numbered.select((F.col("pos") + 1).alias("rank"), "col.row.*")


def with_row_number(
    df: DataFrame, order_by: Ordering, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the group's ``total`` row count.

    Rows are range-partitioned and sorted. A row's position is its row number within the partition
    plus the group's row count in earlier partitions. ``order_by`` must not produce ties within a
    group.
    """
    ordered = _range_partition(df, group_cols, order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    indexed = materialize(ordered.withColumn("_row", F.monotonically_increasing_id()))
    partition_stats = indexed.groupBy(*_GROUP_PARTITION_KEYS).agg(
        F.count("*").alias("_size"), F.min("_row").alias("_first")
    )
    position = F.col("_offset") + F.col("_row") - F.col("_first") + 1
    return indexed.join(
        materialize(_with_offsets(partition_stats)), _GROUP_PARTITION_KEYS
    ).select(*df.columns, position.alias("position"), "total")


def running_total(
    df: DataFrame, weight: str, order_by: Ordering, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the exclusive running sum of ``weight`` per group (``before``) and the group ``total``.

    ``order_by`` must not produce ties within a group.
    """
    partitioned = materialize(_range_partition(df, group_cols, order_by))
    partition_stats = partitioned.groupBy(*_GROUP_PARTITION_KEYS).agg(
        F.sum(weight).alias("_size")
    )
    local_sum = F.sum(weight).over(
        Window.partitionBy(*_GROUP_PARTITION_KEYS).orderBy(*order_by)
    )
    preceding_sum = F.col("_offset") + local_sum - F.col(weight)
    return partitioned.join(
        _with_offsets(partition_stats), _GROUP_PARTITION_KEYS
    ).select(*df.columns, preceding_sum.alias("before"), "total")


def value_below_widest_gap(df: DataFrame, column: str) -> float | None:
    """Return the lower bound of the largest gap between consecutive sorted values.

    Ties are broken by the highest value. If all values are equal, returns that value. Returns None
    for empty input.
    """
    values = df.select(F.col(column).alias("value")).distinct()
    next_value = F.lead("value").over(
        Window.partitionBy(*_GROUP_PARTITION_KEYS).orderBy("value")
    )
    gaps = materialize(_range_partition(values, (), ["value"])).withColumn(
        "gap", next_value - F.col("value")
    )
    partition_stats = gaps.groupBy(*_GROUP_PARTITION_KEYS).agg(
        F.max(F.struct("gap", "value")).alias("inner"),
        F.min("value").alias("least"),
        F.max("value").alias("value"),
    )
    next_partition_min = F.lead("least").over(
        Window.partitionBy("_group").orderBy("_slice")
    )
    boundary_gap = F.struct((next_partition_min - F.col("value")).alias("gap"), "value")
    max_gaps = partition_stats.select(F.greatest("inner", boundary_gap).alias("widest"))
    return max_gaps.agg(F.max("widest")["value"]).first()[0]


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Range-partition ``df``. Boundaries are sampled, so materialize the result before reuse."""
    return df.repartitionByRange(*group_cols, *order_by).withColumns(
        {"_group": group_key(group_cols), "_slice": F.spark_partition_id()}
    )


def _with_offsets(partition_stats: DataFrame) -> DataFrame:
    """Add prefix-sum offsets and group totals to a table with one row per group and partition."""
    group_window = Window.partitionBy("_group")
    return partition_stats.withColumns(
        {
            "_offset": F.sum("_size").over(group_window.orderBy("_slice"))
            - F.col("_size"),
            "total": F.sum("_size").over(group_window),
        }
    )
