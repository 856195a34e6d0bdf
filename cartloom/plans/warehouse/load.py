"""Jobs that ingest the extracts and load the star schema."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.concurrency import run_in_parallel
from cartloom.operators import checks
from cartloom.operators.frames import create_inline_table, union_all
from cartloom.plans.warehouse import tables
from cartloom.plans.warehouse.model import CLEANED_FROM
from cartloom.sources import brazil
from cartloom.sources.extracts import Extracts
from cartloom.sources.schemas import EXTRACT_COLUMNS, extract_schema
from cartloom.sources.store import Snapshot, TableStore

LOADED_DIMENSIONS = [name for name in tables.DIMENSION_SOURCES if name != "dim_date"]


def run_ingest(
    extracts: Extracts,
    landing: TableStore,
    names: Sequence[str] = tuple(EXTRACT_COLUMNS),
) -> DataFrame:
    """Ingest the named extracts as typed tables and return a profile of every column.

    A missing file, missing column or type mismatch fails the job and leaves the existing tables
    unchanged. The landing store can be used as a source wherever extracts are read.
    """
    with landing.transaction() as txn:

        def ingest_extract(name: str) -> DataFrame:
            return txn.write(name, extracts[name])

        ingested_dfs = run_in_parallel(
            landing.spark, *(partial(ingest_extract, name) for name in names)
        )
    profile = checks.profile_columns(dict(zip(names, ingested_dfs, strict=True)))
    return landing.reports.publish("ingest_profile", profile)


def run_lookup_seed(landing: TableStore) -> None:
    """Seed the Brazilian region and holiday lookup tables for sources that don't provide them."""
    years = range(tables.CALENDAR_START.year, tables.CALENDAR_END.year + 1)
    lookups = {
        "state_regions": brazil.state_regions(),
        "public_holidays": brazil.public_holidays(years),
    }
    with landing.transaction() as txn:
        for name, rows in lookups.items():
            txn.write(
                name, create_inline_table(landing.spark, rows, extract_schema(name))
            )


def run_calendar_load(
    extracts: Extracts,
    store: TableStore,
    start: datetime.date = tables.CALENDAR_START,
    end: datetime.date = tables.CALENDAR_END,
) -> DataFrame:
    """Overwrite and return ``dim_date``, reporting total, holiday and payday-window day counts."""
    calendar = store.publish(
        "dim_date", tables.build_calendar(extracts["public_holidays"], start, end)
    )
    metrics = {
        ("days", "all"): F.count("*"),
        ("days", "holiday"): F.count_if("is_holiday"),
        ("days", "payday_window"): F.count_if("payday_window"),
    }
    store.reports.publish("calendar_report", checks.aggregate_checks(calendar, metrics))
    return calendar


def load_tables(
    extracts: Extracts,
    store: TableStore,
    dimensions: Sequence[str] = tuple(tables.DIMENSION_SOURCES),
    keep_resent: bool = False,
) -> Snapshot:
    """Atomically overwrite facts and ``dimensions`` with uncleaned data and return the snapshot.

    Set ``keep_resent`` to skip order line deduplication when auditing the source for duplicates.
    """
    order_lines = tables.delivered_lines(
        extracts["raw_orders"], extracts["raw_order_items"]
    )
    table_dfs = {tables.FACTS: order_lines if keep_resent else order_lines.distinct()}
    table_dfs.update(
        {name: tables.build_dimension(name, extracts) for name in dimensions}
    )
    with store.transaction() as txn:
        txn.write_all(table_dfs)
        txn.notes.pop(CLEANED_FROM, None)
    return txn


def run_load(extracts: Extracts, store: TableStore) -> DataFrame:
    """Load the star schema, report row counts and orphan facts, and return the fact table."""
    sources = {
        source
        for name in LOADED_DIMENSIONS
        for source in tables.DIMENSION_SOURCES[name]
    }
    extracts.verify(["raw_orders", "raw_order_items", *sorted(sources)])
    snapshot = load_tables(extracts, store, LOADED_DIMENSIONS)
    store.reports.publish("load_report", _build_load_report(snapshot))
    return snapshot.read(tables.FACTS)


def count_orphan_facts(snapshot: Snapshot, check_name: str) -> DataFrame:
    """Count the fact rows with no matching dimension row, per foreign key.

    If ``dim_date`` is not loaded, order dates are checked against the default calendar range.
    """
    facts = snapshot.read(tables.FACTS)
    parent_keys = {
        column: snapshot.read(dimension).select(key)
        for column, (dimension, key) in tables.FACT_FOREIGN_KEYS.items()
        if dimension in snapshot.tables
    }
    counts = [checks.count_orphans(facts, parent_keys, check_name)]
    if "dim_date" not in snapshot.tables:
        out_of_range = ~F.col("orderdate").between(
            tables.CALENDAR_START, tables.CALENDAR_END
        )
        counts.append(
            checks.aggregate_checks(
                facts, {(check_name, "orderdate"): F.count_if(out_of_range)}
            )
        )
    return union_all(counts)


def _build_load_report(snapshot: Snapshot) -> DataFrame:
    row_counts = create_inline_table(
        snapshot.spark,
        [("rows", name, table.rows) for name, table in snapshot.tables.items()],
        "check_name string, subject string, n bigint",
    )
    metrics = {
        ("nulls", name): F.count_if(F.isnull(name)) for name in tables.FACT_FOREIGN_KEYS
    }
    null_counts = checks.aggregate_checks(snapshot.read(tables.FACTS), metrics)
    return union_all([row_counts, null_counts, count_orphan_facts(snapshot, "orphans")])


def date_dimension_load(spark: SparkSession, source: str) -> DataFrame:
    """Load the date dimension with holiday, weekend, season and payday attributes."""
    return run_calendar_load(
        Extracts(spark, source), TableStore.scratch(spark, "warehouse")
    )


def warehouse_load(spark: SparkSession, source: str) -> DataFrame:
    """Load the star schema and return the uncleaned facts, one row per delivered order line."""
    return run_load(Extracts(spark, source), TableStore.scratch(spark, "warehouse"))
