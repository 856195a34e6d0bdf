"""A file-based table store with atomic multi-table commits.

Spark's ``overwrite`` mode deletes a table before writing its replacement, and can't span multiple
tables. Here every write goes to a new subfolder, and a small versioned commit file then lists
the active folders::

    <location>/<table>/<unique id>/part-*.parquet
    <location>/_commits/0000000007.json

Readers see a consistent snapshot, never a partial write, and an interrupted job is safe to rerun.
Nothing is deleted; :meth:`TableStore.obsolete_folders` lists what a retention job may remove.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartloom.concurrency import run_in_parallel
from cartloom.session import temporary_defaults
from cartloom.sources import csv_files
from cartloom.sources.folders import Folder
from cartloom.sources.scratch import scratch_location

COMMITS = "_commits"
BUCKET = "bucket"


class MissingTableError(LookupError):
    """Raised when a required table has not been published by an upstream job."""


@dataclass(frozen=True)
class StoredTable:
    """Table metadata recorded in a commit."""

    format: str
    schema: dict[str, Any]
    parts: list[str]
    rows: int

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [column["name"] for column in self.schema["fields"]]


@dataclass
class Snapshot:
    """The store's tables and notes as of one commit."""

    spark: SparkSession
    location: str
    version: int
    tables: dict[str, StoredTable]
    notes: dict[str, Any]

    def require(self, *names: str) -> None:
        """Raise :class:`MissingTableError` if any of the named tables is missing."""
        if missing := [name for name in names if name not in self.tables]:
            raise MissingTableError(
                f"not published in {self.location}: {', '.join(missing)}"
            )

    def read(self, name: str) -> DataFrame:
        """Read the table ``name`` as of this commit."""
        self.require(name)
        return self._scan(self.tables[name])

    def read_buckets(self, name: str, buckets: Collection[int]) -> DataFrame:
        """Read the given ``buckets`` of a table written by :meth:`Transaction.replace_buckets`."""
        self.require(name)
        table = self.tables[name]
        return self._scan(
            replace(
                table, parts=[p for p in table.parts if _parse_bucket_id(p) in buckets]
            )
        )

    def most_parts(self, name: str, buckets: Collection[int] | None = None) -> int:
        """Return the maximum number of folders per bucket among ``buckets`` (default: all)."""
        counts = Counter(map(_parse_bucket_id, self.tables[name].parts))
        return max(
            (n for bucket, n in counts.items() if buckets is None or bucket in buckets),
            default=0,
        )

    def _scan(self, table: StoredTable) -> DataFrame:
        options = csv_files.READ_OPTIONS if table.format == "csv" else {}
        folders = [f"{self.location}/{part}" for part in table.parts]
        return self.spark.read.load(
            folders, table.format, StructType.fromJson(table.schema), **options
        )


class Transaction(Snapshot):
    """A pending commit that reads its own writes, which others can't see until it is committed."""

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` and return the written data."""
        self.tables[name] = self._stage(name, df)
        return self.read(name)

    def write_all(self, dfs: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple tables in parallel."""
        run_in_parallel(
            self.spark, *(partial(self.write, *entry) for entry in dfs.items())
        )

    def build_all(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Like :meth:`write_all`, but also build the DataFrames in parallel.

        Use this when building a table triggers Spark jobs or needs lengthy query planning.
        """

        def build_and_write(name: str) -> None:
            self.write(name, builders[name]())

        run_in_parallel(
            self.spark, *(partial(build_and_write, name) for name in builders)
        )

    def export(self, name: str, df: DataFrame, quote_all: bool = False) -> DataFrame:
        """Overwrite the table ``name`` as CSV with a header and return the written data."""
        self.tables[name] = self._stage(name, df, "csv", quote_all)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to the table ``name``, creating it if needed, and return the appended rows."""
        staged = self._stage(name, df)
        existing = self.tables.get(name, replace(staged, parts=[], rows=0))
        parts = existing.parts + (staged.parts if staged.rows else [])
        self.tables[name] = replace(
            existing, parts=parts, rows=existing.rows + staged.rows
        )
        return self._scan(staged)

    def replace_buckets(
        self, name: str, df: DataFrame, buckets: Collection[int] | None = None
    ) -> None:
        """Overwrite a table's ``buckets`` (default: all). ``df`` must have a ``bucket`` column."""
        staged = self._stage_buckets(name, df)
        parts, n_rows = staged.parts, staged.rows
        if buckets is not None and (existing := self.tables.get(name)):
            parts += [
                part for part in existing.parts if _parse_bucket_id(part) not in buckets
            ]
            n_rows += existing.rows - self.read_buckets(name, buckets).count()
        self.tables[name] = replace(staged, parts=parts, rows=n_rows)

    def append_buckets(self, name: str, df: DataFrame) -> None:
        """Append rows with a ``bucket`` column to a table written by :meth:`replace_buckets`."""
        existing = self.tables[name]
        staged = self._stage_buckets(name, df)
        parts = existing.parts + staged.parts
        n_rows = existing.rows + staged.rows
        self.tables[name] = replace(existing, parts=parts, rows=n_rows)

    def _stage_buckets(self, name: str, df: DataFrame) -> StoredTable:
        staged = self._stage(name, df, partition_by=BUCKET)
        (folder,) = staged.parts
        children = Folder(self.spark, self.location).children(folder)
        return replace(
            staged, parts=[f"{folder}/{child}" for child in children if "=" in child]
        )

    def _stage(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        quote_all: bool = False,
        partition_by: str | None = None,
    ) -> StoredTable:
        part = f"{name}/{self.version:010d}-{uuid.uuid4().hex[:12]}"
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        with temporary_defaults(self.spark):
            if file_format == "csv":
                csv_files.write_csv(observed_df, f"{self.location}/{part}", quote_all)
            else:
                observed_df.write.parquet(
                    f"{self.location}/{part}", partitionBy=partition_by
                )
        schema = StructType(
            [column for column in df.schema if column.name != partition_by]
        )
        return StoredTable(
            file_format, schema.jsonValue(), [part], observation.get["rows"]
        )


class TableStore:
    """A versioned store of the tables published at ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> TableStore:
        """Create an empty temporary store that is deleted when the application exits."""
        return cls(spark, scratch_location(spark, prefix))

    @property
    def reports(self) -> TableStore:
        """A nested store that keeps reports about this store separate from its tables."""
        return TableStore(self.spark, f"{self.location}/reports")

    def exists(self) -> bool:
        """Return whether the store has at least one commit."""
        return self._has_commit(1)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version`` (default: latest). Version 0 is the empty store."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Snapshot(self.spark, self.location, 0, {}, {})
        commit = json.loads(self._folder.read_text(_commit_file_path(version)))
        tables = {
            name: StoredTable(**entry) for name, entry in commit["tables"].items()
        }
        return Snapshot(self.spark, self.location, version, tables, commit["notes"])

    def read(self, name: str) -> DataFrame:
        """Read a table's latest version. For consistent multi-table reads, use :meth:`snapshot`."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits all writes on exit, or none if the block raises."""
        base = self.snapshot()
        txn = Transaction(
            self.spark,
            self.location,
            base.version + 1,
            dict(base.tables),
            dict(base.notes),
        )
        yield txn
        if (txn.tables, txn.notes) != (base.tables, base.notes):
            tables = {name: asdict(table) for name, table in sorted(txn.tables.items())}
            commit = json.dumps({"tables": tables, "notes": txn.notes})
            self._folder.create_text(_commit_file_path(txn.version), commit)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table in its own transaction and return the written data."""
        with self.transaction() as txn:
            return txn.write(name, df)

    def obsolete_folders(self) -> list[str]:
        """List superseded or uncommitted table folders that the latest commit doesn't reference."""
        obsolete = []
        for name, table in self.snapshot().tables.items():
            active, active_parents = set(table.parts), {
                part.rpartition("/")[0] for part in table.parts
            }
            for write_dir in (
                f"{name}/{child}" for child in self._folder.children(name)
            ):
                buckets = (
                    self._folder.children(write_dir)
                    if write_dir in active_parents
                    else []
                )
                folders = [
                    f"{write_dir}/{child}" for child in buckets if "=" in child
                ] or [write_dir]
                obsolete += [
                    f"{self.location}/{folder}"
                    for folder in folders
                    if folder not in active
                ]
        return obsolete

    def _has_commit(self, version: int) -> bool:
        return self._folder.has(_commit_file_path(version))

    def _latest_version(self) -> int:
        """Return the latest commit version.

        Versions are consecutive, so a binary search avoids listing every commit file.
        """
        upper = 1
        while self._has_commit(upper):
            upper *= 2
        lower = upper // 2
        candidates = range(lower + 1, upper)
        return lower + bisect_left(
            candidates, True, key=lambda version: not self._has_commit(version)
        )


def _commit_file_path(version: int) -> str:
    return f"{COMMITS}/{version:010d}.json"


def _parse_bucket_id(part: str) -> int:
    return int(part.rpartition("=")[2])
