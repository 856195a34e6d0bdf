"""Small helpers for building, combining and collecting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class TooManyRowsError(ValueError):
    """Raised when a table that must fit in a single process exceeds its row limit."""


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(f"at most {limit} {description} are supported")
    return rows


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small inline table, which needs no Python worker and has a known size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, matching by name."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_features(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to (``id_cols``..., ``feature``, ``value``), cast to double."""
    numeric_df = df.select(*id_cols, *(F.col(name).cast("double") for name in columns))
    return numeric_df.unpivot(list(id_cols), list(columns), "feature", "value")


def group_key(by: Sequence[str]) -> Column:
    """Build a null-safe composite join key from zero or more columns."""
    return F.struct(F.lit(0).alias("_"), *by)


def collect_sorted_list(value: Column | str, order_by: Column | str) -> Column:
    """Collect a group's values into an array sorted by ``order_by``. Groups must be bounded."""
    value, order_by = (
        F.col(col) if isinstance(col, str) else col for col in (value, order_by)
    )
    entries = F.collect_list(F.struct(order_by.alias("order"), value.alias("value")))
    return F.sort_array(entries)["value"]


def repartition_across_cluster(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition across the whole cluster before a compute-heavy stage with a small input.

    Adaptive query execution sizes partitions by bytes and would coalesce it into too few tasks.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def group_by_block(df: DataFrame, block_col: str, n_blocks: int) -> GroupedData:
    """Group by the zero-based ID in ``block_col``, assigning blocks to partitions round-robin.

    Hash partitioning a few large groups would cause skew. The columns get new expression IDs so
    that a DataFrame can be cogrouped with one derived from it.
    """
    n_partitions = min(n_blocks, get_parallelism(df.sparkSession))
    aliased_df = df.withColumn(block_col, F.col(block_col).cast("int")).toDF(
        *df.columns
    )
    return aliased_df.repartitionById(n_partitions, block_col).groupBy(block_col)


def get_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(configured, spark.sparkContext.defaultParallelism)


def with_totals(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global ``aggregates`` as columns to every row of a small DataFrame."""
    agg_cols = [value.alias(name) for name, value in aggregates.items()]
    aggregated = df.agg(F.collect_list(F.struct(*df.columns)).alias("_rows"), *agg_cols)
    return aggregated.select(F.inline("_rows"), *aggregates)
