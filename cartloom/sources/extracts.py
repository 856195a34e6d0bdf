"""Read the marketplace's raw extracts from a table store, Parquet or CSV."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartloom.concurrency import run_in_parallel
from cartloom.sources.csv_files import read_csv, require_columns
from cartloom.sources.folders import Folder
from cartloom.sources.schemas import EXTRACT_COLUMNS, extract_schema
from cartloom.sources.store import TableStore


class Extracts:
    """Lazily loaded extracts at ``location``, accessed by name: ``extracts["raw_orders"]``.

    Each extract is read from the table store at that location, falling back to ``<name>.parquet``
    and then ``<name>.csv`` (a file or folder). ``overrides`` take precedence over stored extracts.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location
        self._landed = TableStore(spark, location).snapshot()
        self._overrides = dict(overrides or {})
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name, verify=False)
        return self._opened[name]

    def verify(self, names: Iterable[str]) -> None:
        """Raise if an extract or required column is missing.

        Without this check, missing Parquet columns would be read as nulls.
        """
        run_in_parallel(
            self.spark, *(partial(self._open, name, verify=True) for name in names)
        )

    def _open(self, name: str, verify: bool) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if name in self._landed.tables:
            return self._landed.read(name)
        base_path = f"{self.location}/{name}"
        if self._folder.has(f"{name}.parquet"):
            path = f"{base_path}.parquet"
            if verify:
                require_columns(
                    path, self.spark.read.parquet(path).columns, EXTRACT_COLUMNS[name]
                )
            return self.spark.read.schema(extract_schema(name)).parquet(path)
        if self._folder.has(f"{name}.csv"):
            return read_csv(self.spark, f"{base_path}.csv", EXTRACT_COLUMNS[name])
        raise FileNotFoundError(
            f"neither {base_path}.parquet nor {base_path}.csv exists"
        )
