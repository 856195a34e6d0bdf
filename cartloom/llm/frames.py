"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.llm.arrays import run_starts
from cartloom.operators.frames import repartition_across_cluster
from cartloom.session import ROWS_PER_TASK
from cartloom.sources.scratch import materialize

# Maximum number of rows with the same document id to send to a single task.
DUPLICATES_PER_TASK = 256


def document_key() -> Column:
    """Build a join key that matches only duplicates of a document, even with null or reused ids.

    The fields are nullable to match a materialized key's schema; a cast would trigger a shuffle.
    """
    return F.struct(
        "doc_id", F.when(F.isnotnull("text"), F.xxhash64("text")).alias("text_hash")
    )


def pack_rows(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``extra_cols``."""
    aliased_cols = [expr.alias(name) for name, expr in extra_cols.items()]
    return docs.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_rows(
    packed: DataFrame, *keep_cols: str, **computed_cols: Column
) -> DataFrame:
    """Undo :func:`pack_rows` and append the given columns, replacing any with the same name."""
    added = {name.lower() for name in (*keep_cols, *computed_cols)}
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in added
    ]
    return packed.select(
        *(F.col("row").getField(name).alias(name) for name in names),
        *keep_cols,
        *(expr.alias(name) for name, expr in computed_cols.items()),
    )


def totals(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` for joining back to rows that may be skewed on that key.

    Grouping by a struct-wrapped key forces the join to reshuffle this side, which Spark requires
    before it can split skewed partitions on the other side.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    grouped = df.groupBy(F.struct(key).alias("wrapped")).agg(*agg_exprs)
    return grouped.select(F.col("wrapped")[key].alias(key), *aggregates)


def compact_partitions(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce to a partition count suited to ``n_rows`` narrow rows, at least one per core.

    The session's partition count is tuned for text data. Writing or shuffling a narrow table with
    that many partitions costs a task, a file and its buffers for every few rows.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(math.ceil(n_rows / ROWS_PER_TASK), n_cores))


def number_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``repeat``, a consecutive zero-based row number per key, in a way that tolerates skew.

    Rows stay in their partitions; only per-partition key counts are shuffled. Rows are materialized
    with their generated ids so that a task retry cannot renumber them.
    """
    id_cols = {
        "part": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    indexed = materialize(df.sortWithinPartitions(*keys).withColumns(id_cols))
    counts = indexed.groupBy(*keys, "part").agg(
        F.count("*").alias("n"), F.min("serial").alias("first")
    )
    n_preceding = F.sum("n").over(Window.partitionBy(*keys).orderBy("part")) - F.col(
        "n"
    )
    offsets = materialize(
        counts.select(*keys, "part", (n_preceding - F.col("first")).alias("shift"))
    )
    row_number = (F.col("serial") + F.col("shift")).alias("repeat")
    return indexed.join(offsets, [*keys, "part"]).select(*df.columns, row_number)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``kernel`` to batches of groups; each group must fit in a task's memory.

    ``keys`` must be non-null integer columns. The kernel receives a sorted table of complete groups
    and an array of their start offsets, ending with the total row count.
    """

    def apply_kernel(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        return kernel(
            table, np.append(find_group_starts(table), len(table))
        ).to_batches()

    def find_group_starts(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return np.flatnonzero(run_starts(*(rows[key].to_numpy() for key in keys)))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            last_start = find_group_starts(batch)[-1]
            if last_start:
                yield from apply_kernel([*buffered, batch[:last_start]])
                buffered = []
            buffered.append(batch[last_start:])
        if buffered:
            yield from apply_kernel(buffered)

    return (
        repartition_across_cluster(df, *keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(map_partition, schema)
    )
