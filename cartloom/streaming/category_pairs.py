"""Incrementally update category co-purchase counts from a stream of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartloom.concurrency import run_in_parallel
from cartloom.operators.baskets import GLOBAL_SCOPE
from cartloom.operators.cooccurrence import generate_basket_pairs
from cartloom.plans.taxonomy.similarity import CATEGORY_PAIR, product_categories
from cartloom.plans.warehouse.tables import is_delivered
from cartloom.sources.extracts import Extracts
from cartloom.sources.scratch import materialize
from cartloom.sources.store import TableStore, Transaction
from cartloom.streaming.arrivals import start_merge_query
from cartloom.streaming.state import KeyedLookup, BucketedState

PAIR_COUNTS = "category_pair_counts"
ORDER_CATEGORIES = "order_categories"


def start_category_pairs(
    items: DataFrame, extracts: Extracts, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain ``category_pair_counts`` from the ``items`` stream and static ``extracts``.

    Each order's categories are stored as state. A pair is counted for an order in the batch where
    its second category first arrives, so late and duplicate lines are never double-counted.
    """
    delivered_orders = extracts["raw_orders"].where(is_delivered()).select("order_id")
    order_lookup, product_lookup = run_in_parallel(
        store.spark,
        lambda: KeyedLookup(delivered_orders, "order_id"),
        lambda: KeyedLookup(product_categories(extracts["raw_products"]), "product_id"),
    )

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        incoming = batch_df.join(order_lookup.for_keys_of(batch_df), "order_id")
        incoming = incoming.join(product_lookup.for_keys_of(batch_df), "product_id")
        incoming = incoming.select("order_id", "category")
        state = BucketedState(
            txn, ORDER_CATEGORIES, batch_df.select("order_id"), like=incoming
        )
        existing = state.rows.join(
            batch_df.select("order_id").distinct(), "order_id", "semi"
        )
        basket_items = materialize(
            incoming.selectExpr("*", "true AS fresh")
            .union(existing.selectExpr("*", "false"))
            .groupBy(F.col("order_id").alias("basket"), F.col("category").alias("item"))
            .agg(F.min("fresh").alias("fresh"), F.lit(GLOBAL_SCOPE).alias("scope"))
        )
        new_items = basket_items.where("fresh").select("basket", "item")
        run_in_parallel(
            store.spark,
            lambda: state.add(new_items),
            lambda: _update_pair_counts(txn, basket_items),
        )

    return start_merge_query(
        store,
        "category_pairs",
        items.select("order_id", "product_id"),
        merge_batch,
        every,
    )


def _update_pair_counts(txn: Transaction, basket_items: DataFrame) -> None:
    new_pairs = generate_basket_pairs(basket_items).where("a.fresh OR b.fresh")
    deltas = materialize(
        new_pairs.groupBy("a.item", "b.item").count().toDF(*CATEGORY_PAIR, "n_both")
    )
    counts = BucketedState(txn, PAIR_COUNTS, deltas.select(CATEGORY_PAIR), like=deltas)
    counts.replace(
        counts.rows.union(deltas)
        .groupBy(CATEGORY_PAIR)
        .agg(F.sum("n_both").alias("n_both"))
    )
