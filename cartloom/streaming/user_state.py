"""Track each user's purchased products and latest purchase from a stream of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartloom.concurrency import run_in_parallel
from cartloom.plans.recommendation.history import USER
from cartloom.plans.warehouse import tables
from cartloom.sources.extracts import Extracts
from cartloom.sources.scratch import materialize
from cartloom.sources.store import TableStore, Transaction
from cartloom.streaming.arrivals import start_merge_query
from cartloom.streaming.state import KeyedLookup, BucketedState

USER_STATE = "user_state"
COUNTED_LINES = "counted_lines"


def start_user_state(
    items: DataFrame, extracts: Extracts, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain ``user_state`` from the ``items`` stream and static ``extracts``.

    Each new line becomes a partial state that is merged with the user's stored state. The merge
    is order-independent, so a late-arriving line can't overwrite a more recent purchase.
    """
    sales = extracts["raw_orders"].where(tables.is_delivered())
    sales = sales.join(extracts["raw_customers"], "customer_id")
    sales = sales.select("order_id", USER, tables.order_date().alias("orderdate"))
    order_lookup = KeyedLookup(sales.dropna(), "order_id")

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        keys = batch_df.select(tables.LINE_KEY)
        counted_lines = BucketedState(txn, COUNTED_LINES, keys, like=keys)
        new_lines = batch_df.distinct().join(
            counted_lines.rows, tables.LINE_KEY, "anti"
        )
        new_purchases = materialize(
            new_lines.join(order_lookup.for_keys_of(batch_df), "order_id")
        )
        run_in_parallel(
            store.spark,
            lambda: counted_lines.add(new_purchases.select(tables.LINE_KEY)),
            lambda: _update_users(txn, new_purchases),
        )

    lines = items.where(tables.has_valid_freight()).select(
        *tables.LINE_KEY, "product_id"
    )
    return start_merge_query(store, "user_state", lines.dropna(), merge_batch, every)


def _update_users(txn: Transaction, purchases: DataFrame) -> None:
    updates = purchases.select(
        USER,
        F.lit(1).cast("bigint").alias("n_units"),
        F.array("product_id").alias("products"),
        F.col("orderdate").alias("last_date"),
        F.col("product_id").alias("last_product"),
    )
    user_state = BucketedState(txn, USER_STATE, purchases.select(USER), like=updates)
    user_state.replace(_merged(user_state.rows.union(updates)))


def _merged(states: DataFrame) -> DataFrame:
    """Aggregate partial states into one row per user.

    Products are collected as a set, so repeat purchases don't increase the state size.
    """
    exploded_df = states.select("*", F.posexplode("products").alias("place", "product"))
    latest_purchase = F.min(F.struct(-F.unix_date("last_date"), "last_product"))
    return exploded_df.groupBy(USER).agg(
        F.sum(F.when(F.col("place") == 0, F.col("n_units"))).alias("n_units"),
        F.sort_array(F.collect_set("product")).alias("products"),
        F.max("last_date").alias("last_date"),
        latest_purchase["last_product"].alias("last_product"),
    )
