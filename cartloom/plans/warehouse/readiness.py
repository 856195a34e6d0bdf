"""Readiness report showing whether the warehouse has the data each analysis requires."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.operators.frames import union_all
from cartloom.plans.warehouse.model import VIEW_COLUMNS, Warehouse, open_warehouse
from cartloom.sources.store import TableStore


def run_readiness(warehouse: Warehouse, output: TableStore) -> DataFrame:
    """Write and return ``readiness``, and write table row counts to ``readiness_inventory``."""
    warehouse = warehouse.pinned(
        "order_id", "customer_id", "product_id", "orderdate", "total_item_value"
    )
    with output.transaction() as txn:
        txn.write_all(
            {
                "readiness": _check_readiness(warehouse),
                "readiness_inventory": _build_inventory(warehouse),
            }
        )
    return txn.read("readiness")


def _check_readiness(warehouse: Warehouse) -> DataFrame:
    n_uppercase_states = F.count_if(F.col("seller_state") == F.upper("seller_state"))
    return union_all(
        [
            _aggregate_checks(
                warehouse.product_baskets(), product_baskets=F.count("*")
            ),
            _aggregate_checks(
                warehouse.category_lines(),
                category_baskets=F.count_distinct("order_id"),
                basket_groups=F.count_distinct("group_name"),
            ),
            _aggregate_checks(
                warehouse.orders_with_holiday(),
                orders_with_holiday=F.count("*"),
                holiday_orders=F.count_if("is_holiday"),
            ),
            _aggregate_checks(
                warehouse.customer_features(),
                customer_features=F.count("*"),
                customers_with_region=F.count("region"),
                regions=F.count_distinct("region"),
                frequency_range=_concat_as_string(
                    F.min("frequency"), " / ", F.max("frequency")
                ),
            ),
            _aggregate_checks(
                warehouse.facts("customer_id", "product_id", "orderdate"),
                facts=F.count("*"),
                fact_customers=F.count_distinct("customer_id"),
                fact_products=F.count_distinct("product_id"),
                date_range=_concat_as_string(
                    F.min("orderdate"), " .. ", F.max("orderdate")
                ),
            ),
            _aggregate_checks(
                warehouse.product_groups(),
                grouped_products=F.count("category_group_id"),
            ),
            _aggregate_checks(
                warehouse.dimension("dim_sellers"),
                seller_states_upper=_concat_as_string(
                    n_uppercase_states, "/", F.count("*")
                ),
            ),
        ]
    )


def _build_inventory(warehouse: Warehouse) -> DataFrame:
    tables = warehouse.countable_tables()
    totals = _aggregate_checks(
        warehouse.spark.range(0),
        tables=F.lit(len(tables)),
        views=F.lit(len(VIEW_COLUMNS)),
    )
    row_counts = (
        _aggregate_checks(df, **{name: F.count("*")}) for name, df in tables.items()
    )
    return union_all([totals, *row_counts])


def _aggregate_checks(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per aggregate over ``df``, with its ``check_name`` and string ``result``."""
    wide_df = df.agg(
        *(expr.cast("string").alias(name) for name, expr in aggregates.items())
    )
    return wide_df.unpivot([], list(aggregates), "check_name", "result")


def _concat_as_string(left: Column, separator: str, right: Column) -> Column:
    return F.concat(left.cast("string"), F.lit(separator), right.cast("string"))


def readiness_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """Return the counts and ranges that rule mining, segmentation and recommendation depend on."""
    return run_readiness(
        open_warehouse(spark, source), TableStore.scratch(spark, "readiness")
    )
