"""Data quality audit of a stored warehouse, run before downstream analyses.

Failed checks are reported rather than raised, so the full report is always written.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.operators import checks
from cartloom.operators.frames import create_inline_table, union_all
from cartloom.plans.warehouse import tables
from cartloom.plans.warehouse.load import count_orphan_facts, load_tables
from cartloom.plans.warehouse.model import VIEW_COLUMNS, StoredWarehouse
from cartloom.sources.extracts import Extracts
from cartloom.sources.store import Snapshot, TableStore

# National holidays that the date dimension must flag.
KNOWN_HOLIDAYS = (
    datetime.date(2017, 9, 7),
    datetime.date(2017, 11, 15),
    datetime.date(2017, 12, 25),
    datetime.date(2018, 4, 21),
    datetime.date(2018, 5, 1),
)
# Audit subject -> (table, primary key columns).
MAIN_KEYS = {
    "customers": ("dim_customers", ["customer_id"]),
    "sellers": ("dim_sellers", ["seller_id"]),
    "products": ("dim_products", ["product_id"]),
    "facts": (tables.FACTS, tables.LINE_KEY),
}
LOOKUP_KEYS = {
    "dim_region": ["region_id", "state"],
    "dim_category_group": ["group_id", "group_name"],
    "dim_date": ["date"],
}
# Nullable dimension foreign key -> (child table, parent table, parent key).
NULLABLE_FOREIGN_KEYS = {
    "region_id": ("dim_customers", "dim_region", "region_id"),
    "category_group_id": ("dim_products", "dim_category_group", "group_id"),
}

_RESULT_SCHEMA = "check_name string, subject string, n bigint, passed boolean"


def run_audit(
    store: TableStore,
    expected_rows: Mapping[str, int] | None = None,
    known_holidays: Sequence[datetime.date] = KNOWN_HOLIDAYS,
) -> DataFrame:
    """Write the ``audit_*`` reports for ``store`` and return the integrity check results.

    If tables or columns are missing, the data checks are skipped and the result lists the
    affected tables instead.
    """
    snapshot = store.snapshot()
    table_columns = {name: table.columns for name, table in snapshot.tables.items()}
    schema_errors = [
        row
        for row in _check_schemas("table", tables.TABLE_COLUMNS, table_columns)
        if row[3]
    ]
    reports = {"audit_row_counts": _check_row_counts(snapshot, expected_rows or {})}
    views: dict[str, DataFrame] = {}
    if schema_errors:
        failures = [
            ("missing_columns", name, len(missing), False)
            for _, name, _, missing in schema_errors
        ]
        reports["audit_checks"] = create_inline_table(
            store.spark, failures, _RESULT_SCHEMA
        )
    else:
        views = StoredWarehouse(snapshot).views()
        reports |= {
            "audit_checks": _check_integrity(snapshot),
            "audit_views": _view_samples(views),
            "audit_consistency": _check_consistency(snapshot),
            "audit_distributions": _distributions(snapshot),
            "audit_known_holidays": _check_known_holidays(snapshot, known_holidays),
            "audit_fact_dates": snapshot.read(tables.FACTS).agg(
                F.min("orderdate").alias("first_order"),
                F.max("orderdate").alias("last_order"),
            ),
        }
    reports["audit_shape"] = _build_schema_report(store.spark, table_columns, views)
    with store.reports.transaction() as txn:
        for stale_report in [name for name in txn.tables if name.startswith("audit_")]:
            del txn.tables[stale_report]
        txn.write_all(reports)
    return txn.read("audit_checks")


def _check_schemas(
    kind: str, expected: Mapping[str, list[str]], actual: Mapping[str, list[str]]
) -> list[tuple[str, str, str, list[str]]]:
    """Return ``(kind, name, status, missing_columns)`` for each table or view."""
    rows = []
    for name in sorted({*expected, *actual}):
        missing = [
            column
            for column in expected.get(name, [])
            if column not in actual.get(name, [])
        ]
        if name not in actual:
            status = "missing"
        elif name not in expected:
            status = "extra"
        else:
            status = "incomplete" if missing else "ok"
        rows.append((kind, name, status, missing))
    return rows


def _build_schema_report(
    spark: SparkSession,
    table_columns: Mapping[str, list[str]],
    views: Mapping[str, DataFrame],
) -> DataFrame:
    """Report the schema status of each table and view, including other ``v_*`` session views."""
    session_views = {
        view.viewName: [] for view in spark.sql("SHOW VIEWS LIKE 'v_*'").collect()
    }
    view_columns = session_views | {name: view.columns for name, view in views.items()}
    rows = [
        *_check_schemas("table", tables.TABLE_COLUMNS, table_columns),
        *_check_schemas("view", VIEW_COLUMNS, view_columns),
    ]
    schema = "kind string, name string, status string, missing_columns array<string>"
    return create_inline_table(spark, rows, schema).withColumn(
        "passed", F.col("status") == "ok"
    )


def _check_row_counts(snapshot: Snapshot, expected: Mapping[str, int]) -> DataFrame:
    actual = {name: table.rows for name, table in snapshot.tables.items()}
    rows = [
        (name, actual.get(name, 0), expected.get(name))
        for name in {**actual, **expected}
    ]
    counts = create_inline_table(
        snapshot.spark, rows, "table_name string, actual bigint, expected bigint"
    )
    return counts.withColumn(
        "passed", F.expr("coalesce(actual = expected, actual > 0)")
    )


def _check_integrity(snapshot: Snapshot) -> DataFrame:
    foreign_keys = {
        table: [column] for column, (table, _, _) in NULLABLE_FOREIGN_KEYS.items()
    }
    foreign_keys[tables.FACTS] = list(tables.FACT_FOREIGN_KEYS)
    results = [count_orphan_facts(snapshot, "orphans")]
    for subject, (name, key) in MAIN_KEYS.items():
        df = snapshot.read(name)
        null_counts = {
            ("nulls", fk): F.count_if(F.isnull(fk)) for fk in foreign_keys.get(name, [])
        }
        results.append(
            checks.aggregate_checks(
                df, {("rows", subject): F.count("*"), **null_counts}
            )
        )
        results.append(checks.count_duplicate_keys(df, key, "duplicate_keys", subject))
    for column, (name, parent, key) in NULLABLE_FOREIGN_KEYS.items():
        parent_keys = {column: snapshot.read(parent).select(key)}
        results.append(
            checks.count_orphans(snapshot.read(name), parent_keys, "orphans")
        )
    for subject, df, column in (
        ("orderdate", snapshot.read(tables.FACTS), "orderdate"),
        ("grouped_categories", _group_members(snapshot), "product_category_name"),
    ):
        results.append(
            checks.aggregate_checks(
                df, {("distinct", subject): F.count_distinct(column)}
            )
        )

    check_name, n = F.col("check_name"), F.col("n")
    passed = (
        F.when(check_name.isin("rows", "distinct"), n > 0)
        .when(
            (check_name == "nulls") & F.col("subject").isin(*NULLABLE_FOREIGN_KEYS),
            True,
        )
        .otherwise(n == 0)
    )
    return union_all(results).withColumn("passed", passed)


def _check_consistency(snapshot: Snapshot) -> DataFrame:
    """Check for incorrect item totals, null primary keys, and null or duplicate lookup keys."""
    results = []
    for name, key in MAIN_KEYS.values():
        metrics = {
            ("null_key", f"{name}.{column}"): F.count_if(F.isnull(column))
            for column in key
        }
        if name == tables.FACTS:
            total_mismatch = ~F.col("total_item_value").eqNullSafe(tables.item_total())
            metrics["wrong_total", f"{name}.total_item_value"] = F.count_if(
                total_mismatch
            )
        results.append(checks.aggregate_checks(snapshot.read(name), metrics))
    for name, keys in LOOKUP_KEYS.items():
        invalid_key_counts = {
            ("bad_key", f"{name}.{key}"): F.count("*") - F.count_distinct(key)
            for key in keys
        }
        results.append(checks.aggregate_checks(snapshot.read(name), invalid_key_counts))
    return union_all(results).withColumn("passed", F.col("n") == 0)


def _group_members(snapshot: Snapshot) -> DataFrame:
    """Return the product ``count`` per group and category, with nulls for empty groups."""
    by_category = snapshot.read("dim_products").groupBy(
        "category_group_id", "product_category_name"
    )
    return snapshot.read("dim_category_group").join(
        by_category.count(), F.col("group_id") == F.col("category_group_id"), "left"
    )


def _distributions(snapshot: Snapshot) -> DataFrame:
    calendar = snapshot.read("dim_date")
    category_counts = _group_members(snapshot)
    one = F.lit(1)
    product_count = F.coalesce("count", F.lit(0))
    distribution_specs = [
        (calendar, "days", F.lit("holiday"), F.col("is_holiday")),
        (calendar, "days", F.lit("payday_window"), F.col("payday_window")),
        (calendar, "days_per_season", F.col("season"), one),
        (snapshot.read("dim_region"), "states_per_region", F.col("macro_region"), one),
        (category_counts, "products_per_group", F.col("group_name"), product_count),
        (
            category_counts,
            "categories_per_group",
            F.col("group_name"),
            product_count > 0,
        ),
    ]
    combined_df = union_all(
        df.select(F.lit(name), subject, n.cast("bigint")).toDF(
            "distribution", "subject", "n"
        )
        for df, name, subject, n in distribution_specs
    )
    return combined_df.groupBy("distribution", "subject").agg(F.sum("n").alias("n"))


def _check_known_holidays(
    snapshot: Snapshot, holidays: Sequence[datetime.date]
) -> DataFrame:
    holidays_df = create_inline_table(
        snapshot.spark, [(day,) for day in holidays], "date date"
    )
    return holidays_df.join(snapshot.read("dim_date"), "date", "left").select(
        "date", "holiday_name", F.coalesce("is_holiday", F.lit(False)).alias("passed")
    )


def _view_samples(views: Mapping[str, DataFrame]) -> DataFrame:
    """Return each view's row count and first row in key order. Empty views fail the check."""
    samples = union_all(
        view.agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("n_rows"),
            F.to_json(F.min(F.struct(*view.columns))).alias("sample_row"),
        )
        for name, view in views.items()
    )
    return samples.withColumn("passed", F.col("n_rows") > 0)


def warehouse_audit(spark: SparkSession, source: str) -> DataFrame:
    """Load the extracts without deduplication and count rows, duplicate keys, nulls and orphans."""
    store = TableStore.scratch(spark, "warehouse")
    load_tables(Extracts(spark, source), store, keep_resent=True)
    return run_audit(store)
