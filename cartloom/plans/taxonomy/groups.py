"""Maintain and publish the current category groups."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.concurrency import run_in_parallel
from cartloom.operators import checks
from cartloom.operators.frames import create_inline_table, collect_sorted_list
from cartloom.plans.warehouse.model import Warehouse, open_warehouse
from cartloom.sources.store import TableStore

logger = logging.getLogger(__name__)

GROUPS = "dim_category_group"
# Name overrides, keyed by group ID, for groups whose top category is not representative.
CURATED_NAMES = {
    1: "fashion_apparel",
    7: "electronics_misc",
    8: "gifts_household",
    9: "music_homecomfort",
    10: "personal_care_acc",
}
LEADING_CATEGORIES = 3


def run_rename(
    store: TableStore, names: Mapping[int, str] = CURATED_NAMES
) -> DataFrame:
    """Rename stored groups by ID and return the stored table with a ``previous_name`` column.

    If the result would contain duplicate names, log a warning and leave the table unchanged.
    """
    new_names = create_inline_table(
        store.spark, names.items(), "group_id bigint, new_name string"
    )
    with store.transaction() as txn:
        existing_groups = txn.read(GROUPS)
        renamed = existing_groups.join(new_names, "group_id", "left").select(
            "group_id",
            F.coalesce("new_name", "group_name").alias("group_name"),
            "description",
        )
        duplicate = renamed.groupBy("group_name").count().where("count > 1").first()
        if duplicate is None:
            txn.write(GROUPS, renamed)
        else:
            logger.warning(
                "no group was renamed: '%s' would be used twice", duplicate.group_name
            )
    previous_names = existing_groups.select(
        "group_id", F.col("group_name").alias("previous_name")
    )
    updated_groups = txn.read(GROUPS).join(previous_names, "group_id")
    return updated_groups.select(
        "group_id", "group_name", "previous_name", "description"
    )


def run_group_report(warehouse: Warehouse, output: TableStore) -> DataFrame:
    """Export each non-empty group's size and categories as quoted CSV, and write overall totals."""
    category_col = "product_category_name"
    product_count = F.col("count")
    category_sizes = (
        warehouse.product_categories()
        .groupBy(F.col("category_group_id").alias("group_id"), category_col)
        .count()
    )
    top_categories = F.slice(
        collect_sorted_list(category_col, -product_count), 1, LEADING_CATEGORIES
    )
    report = (
        category_sizes.join(warehouse.dimension(GROUPS), "group_id")
        .groupBy("group_id", "group_name")
        .agg(
            F.count("*").alias("n_categories"),
            F.sum(product_count).alias("n_products"),
            F.array_join(top_categories, ", ").alias("top_categories"),
            F.array_join(collect_sorted_list(category_col, product_count), ", ").alias(
                "all_categories"
            ),
        )
    )
    sales_metrics = {
        ("total", "facts"): F.count("*"),
        ("total", "orders"): F.count_distinct("order_id"),
    }
    totals = checks.aggregate_checks(warehouse.facts("order_id"), sales_metrics).union(
        checks.aggregate_checks(
            category_sizes, {("total", "categories"): F.count_distinct(category_col)}
        )
    )
    with output.transaction() as txn:
        run_in_parallel(
            output.spark,
            lambda: txn.write("group_report_totals", totals),
            lambda: txn.export(
                "group_report_csv", txn.write("group_report", report), quote_all=True
            ),
        )
    return txn.read("group_report")


def category_group_rename(spark: SparkSession, source: str) -> DataFrame:
    """Publish the group dimension and apply the curated names atomically."""
    store = TableStore.scratch(spark, "warehouse")
    store.publish(GROUPS, open_warehouse(spark, source).dimension(GROUPS))
    return run_rename(store)


def category_group_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each category group's size, top categories and full category list."""
    return run_group_report(
        open_warehouse(spark, source), TableStore.scratch(spark, "groups")
    )
