"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Results used by several downstream steps are written to Parquet rather than cached. They then
survive executor loss, have truncated lineage and support column pruning, and the optimizer knows
their actual size when deciding whether to use a broadcast join.

Aggregates that are joined back to their input are also materialized. Spark splits a skewed join
key only if both sides come directly from a shuffle, which an aggregate on that key doesn't.

A table is deleted when the application ends or when its enclosing :func:`workspace` exits.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartloom.session import RUNTIME_DEFAULTS, is_single_machine, temporary_defaults
from cartloom.sources.folders import TemporaryFolder

# A step's shuffle files are never read after it is materialized, so clean them up eagerly.
_PROMPT_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_lock = threading.Lock()
_current_workspace: ContextVar[Workspace | None] = ContextVar("workspace", default=None)


class Workspace:
    """Tracks the tables materialized within one :func:`workspace` context for cleanup."""

    def __init__(self, parent: Workspace | None) -> None:
        self._outer = parent
        self._removers: dict[DataFrame, Callable[[], None]] = {}

    def own(self, table: DataFrame, cleanup: Callable[[], None]) -> None:
        """Register a ``cleanup`` callback to run when ``table`` is released."""
        self._removers[table] = cleanup

    def result(self, frame: DataFrame) -> DataFrame:
        """Return ``frame`` as a materialized table that outlives this workspace."""
        table = frame if frame in self._removers else materialize(frame)
        cleanup = self._removers.pop(table)
        if self._outer:
            self._outer.own(table, cleanup)
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete ``tables`` immediately, ignoring any that this workspace doesn't own."""
        for table in tables:
            if cleanup := self._removers.pop(table, None):
                cleanup()

    def close(self) -> None:
        """Delete all remaining tables in this workspace."""
        self.release(*self._removers)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Open a workspace that deletes its tables on exit and shuffle files after each write."""
    scope = Workspace(_current_workspace.get())
    token = _current_workspace.set(scope)
    try:
        with temporary_defaults(spark, {**RUNTIME_DEFAULTS, **_PROMPT_CLEANUP}):
            yield scope
    finally:
        _current_workspace.reset(token)
        scope.close()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to the system temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's temporary folder, which is deleted on exit."""
    return _application_folder(spark).new_location(prefix)


def materialize(
    frame: DataFrame,
    partition_by: str | None = None,
    reader: SparkSession | None = None,
) -> DataFrame:
    """Write ``frame`` to temporary Parquet and read it back in ``reader`` or its own session."""
    spark = reader or frame.sparkSession
    folder = _application_folder(spark)
    location = folder.new_location("step")
    with temporary_defaults(spark):
        frame.write.parquet(location, partitionBy=partition_by)
    table = spark.read.schema(frame.schema).parquet(location)
    if scope := _current_workspace.get():
        scope.own(table, partial(folder.free, location))
    return table


def materialize_measured(
    frame: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return metrics observed during the same write."""
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    return materialize(frame.observe(observation, *metric_exprs)), observation.get


def materialize_counted(frame: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    table, metrics = materialize_measured(frame, rows=F.count("*"))
    return table, metrics["rows"]


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    parent = shared_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    with _lock:
        if key not in _application_folders:
            _application_folders[key] = TemporaryFolder(spark, parent)
        return _application_folders[key]
