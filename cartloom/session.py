"""Spark configuration that the library relies on, and a session builder for standalone runs."""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Most joins here feed an aggregation on the join key. By default Spark leaves such a join
    # skewed to avoid an extra shuffle, so one task gets all rows of a hot order, product or user.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The tables are mostly hexadecimal IDs, which Snappy compresses poorly.
    "spark.sql.parquet.compression.codec": "zstd",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Adaptive query execution re-renders the plan after every stage.
    "spark.sql.ui.explainMode": "simple",
    # A job compiles several hundred distinct stages; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tasks are small in local mode: each needs less memory, and more are needed to use all cores.
LOCAL_DEFAULTS = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000",
}

ROWS_PER_TASK = 200_000

_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_lock = threading.Lock()


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = RUNTIME_DEFAULTS
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that the user hasn't set on the session.

    Keys are reference-counted across threads and unset when the last context using them exits.
    """
    with _conf_lock:
        managed_keys = [
            key
            for key in defaults
            if _conf_ref_counts[spark, key] or not spark.conf.get(key, None)
        ]
        for key in managed_keys:
            _conf_ref_counts[spark, key] += 1
            spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        with _conf_lock:
            for key in managed_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def limit_rows_per_task(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Read and shuffle ``n_rows`` in tasks of about :data:`ROWS_PER_TASK` rows or fewer.

    Spark sizes tasks by compressed bytes, but chained sorts and hash tables use many times that in
    memory. Unlike a repartition, this adds no shuffle and still lets Spark split skewed join keys.
    """
    n_tasks = max(
        math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    partition_conf_keys = (
        "spark.sql.files.minPartitionNum",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        "spark.sql.adaptive.coalescePartitions.minPartitionNum",
    )
    return temporary_defaults(spark, dict.fromkeys(partition_conf_keys, str(n_tasks)))


def is_single_machine(master: str) -> bool:
    """Return whether the master URL selects local mode, where all tasks run in one process."""
    return master == "local" or master.startswith("local[")


def build_session(
    app_name: str = "cartloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    local_defaults = LOCAL_DEFAULTS if master and is_single_machine(master) else {}
    conf = {
        **STARTUP_DEFAULTS,
        **RUNTIME_DEFAULTS,
        **local_defaults,
        **(settings or {}),
    }
    return builder.config(map=conf).getOrCreate()
