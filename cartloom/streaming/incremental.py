"""Incrementally merge batches into facts and per-customer totals, avoiding a full reload."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.concurrency import run_in_parallel
from cartloom.operators.frames import collect_bounded
from cartloom.sources.extracts import Extracts
from cartloom.sources.scratch import materialize, workspace
from cartloom.sources.store import TableStore, Transaction
from cartloom.streaming.facts import FactBatch
from cartloom.streaming.state import BucketedState

TOTALS = "customer_totals"
FINISHED_BATCHES = "finished_batches"
# Upper bound on the number of quarters in years 1 to 9999.
MAX_QUARTERS = 40_000
# Placeholder batch date for empty extracts, so that the merge still creates the tables.
EMPTY_BATCH = datetime.date(1970, 1, 1)


def merge_batch(
    store: TableStore,
    batch_date: datetime.date,
    orders: DataFrame,
    items: DataFrame,
    checksum: str | None = None,
) -> None:
    """Merge the raw rows for ``batch_date`` into the store in a single commit.

    Lines are buffered until their order arrives. The merge is idempotent, so a batch that has
    gained rows can be reprocessed. A batch is skipped only if its ``checksum`` matches the one
    recorded when it last completed.
    """
    with workspace(store.spark), store.transaction() as txn:
        completed_batches = txn.notes.get(FINISHED_BATCHES, {})
        if (
            checksum is None
            or completed_batches.get(batch_date.isoformat()) != checksum
        ):
            fact_batch = FactBatch(txn, orders, items)
            run_in_parallel(
                store.spark,
                fact_batch.store,
                lambda: _update_totals(txn, fact_batch, batch_date),
            )
            txn.notes[FINISHED_BATCHES] = {
                **completed_batches,
                batch_date.isoformat(): checksum,
            }


def run_quarterly_merge(extracts: Extracts, store: TableStore) -> DataFrame:
    """Merge the extracts in quarterly batches by ``received_at`` and return the customer totals.

    The extracts are partitioned by quarter in one pass, so each batch reads only its own rows.
    """
    quarter = F.trunc(F.col("received_at").cast("date"), "quarter")

    def partition_by_quarter(name: str) -> DataFrame:
        df = extracts[name].withColumns({"quarter": quarter, "hash": F.xxhash64("*")})
        return materialize(df, partition_by="quarter")

    with workspace(store.spark):
        orders, items = run_in_parallel(
            store.spark,
            lambda: partition_by_quarter("raw_orders"),
            lambda: partition_by_quarter("raw_order_items"),
        )
        hashes = orders.select("quarter", "hash").union(items.select("quarter", "hash"))
        quarter_checksums = hashes.groupBy("quarter").agg(_checksum(F.col("hash")))
        batches = sorted(collect_bounded(quarter_checksums, MAX_QUARTERS, "quarters"))
        for batch_date, checksum in batches or [(EMPTY_BATCH, "")]:
            in_batch = F.col("quarter") == batch_date
            merge_batch(
                store,
                batch_date,
                orders.where(in_batch),
                items.where(in_batch),
                checksum,
            )
    return store.read(TOTALS)


def _checksum(row_hash: Column) -> Column:
    return F.sum(row_hash.cast("decimal(38,0)")).cast("string")


def _update_totals(
    txn: Transaction, fact_batch: FactBatch, batch_date: datetime.date
) -> None:
    """Add the new facts to the customer totals, counting each order only on its first fact."""
    new_facts = fact_batch.new_facts().dropna(subset="customer_id")
    order_totals = new_facts.groupBy("customer_id", "order_id").agg(
        F.count("*").alias("n_facts"), F.sum("total_item_value").alias("monetary")
    )
    counted_orders = (
        fact_batch.earlier_facts()
        .select("order_id", F.lit(True).alias("counted"))
        .distinct()
    )
    deltas = order_totals.join(counted_orders, "order_id", "left").select(
        "customer_id",
        F.isnull("counted").cast("bigint").alias("n_orders"),
        "n_facts",
        "monetary",
        F.lit(batch_date).alias("first_batch"),
        F.lit(batch_date).alias("last_batch"),
    )
    customer_totals = BucketedState(
        txn, TOTALS, new_facts.select("customer_id"), like=deltas
    )
    customer_totals.replace(
        customer_totals.rows.union(deltas)
        .groupBy("customer_id")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.sum("n_facts").alias("n_facts"),
            F.sum("monetary").cast("decimal(21,2)").alias("monetary"),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )
    )


def incremental_warehouse_merge(spark: SparkSession, source: str) -> DataFrame:
    """Return customer totals from a quarterly merge that handles late and duplicate rows."""
    return run_quarterly_merge(
        Extracts(spark, source), TableStore.scratch(spark, "incremental")
    )
