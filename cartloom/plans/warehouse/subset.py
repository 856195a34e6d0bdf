"""Filter the extracts to multi-product orders while preserving referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.operators.frames import union_all
from cartloom.sources.extracts import Extracts
from cartloom.sources.store import TableStore

_ORDER_DETAIL_TABLES = ("raw_order_items", "raw_reviews", "raw_payments")
# Parent table -> (child table, join key). Only rows referenced by the filtered child are kept.
_REFERENCED_TABLES = {
    "raw_customers": ("raw_orders", "customer_id"),
    "raw_products": ("raw_order_items", "product_id"),
    "raw_sellers": ("raw_order_items", "seller_id"),
}


def multi_product_orders(order_lines: DataFrame) -> DataFrame:
    """Return the ``order_id`` of each order with at least two distinct products."""
    counts = order_lines.groupBy("order_id").agg(
        F.count_distinct("product_id").alias("n_products")
    )
    return counts.where("n_products > 1").select("order_id")


def run_multi_item_subset(extracts: Extracts, output: TableStore) -> DataFrame:
    """Write the seven filtered extracts to ``output`` and return their input and output row counts.

    Rows are not modified or deduplicated, so the subset is a drop-in replacement for the extracts.
    """

    def filter_extract(name: str, keys: DataFrame) -> DataFrame:
        return (
            extracts[name]
            .join(keys, keys.columns, "left_semi")
            .select(*extracts[name].columns)
        )

    if output.location == extracts.location:
        raise ValueError(
            "the subset would hide the full extracts; choose another output"
        )
    order_ids = multi_product_orders(extracts["raw_order_items"])
    with output.transaction() as txn:
        orders = txn.write("raw_orders", filter_extract("raw_orders", order_ids))
        txn.write_all(
            {
                name: filter_extract(name, orders.select("order_id"))
                for name in _ORDER_DETAIL_TABLES
            }
        )
        txn.write_all(
            {
                name: filter_extract(
                    name, txn.read(child_table).select(join_key).distinct()
                )
                for name, (child_table, join_key) in _REFERENCED_TABLES.items()
            }
        )
        summary = union_all(
            extracts[name].agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("rows_in"),
                F.lit(txn.tables[name].rows).cast("bigint").alias("rows_kept"),
            )
            for name in ("raw_orders", *_ORDER_DETAIL_TABLES, *_REFERENCED_TABLES)
        )
        return txn.write("filter_summary", summary)


def multi_item_dataset(spark: SparkSession, source: str) -> DataFrame:
    """Filter the extracts to multi-product orders and return the input and output row counts."""
    return run_multi_item_subset(
        Extracts(spark, source), TableStore.scratch(spark, "subset")
    )
