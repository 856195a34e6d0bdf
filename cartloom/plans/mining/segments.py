"""Product rules for each customer segment, mined in a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.concurrency import run_in_parallel, locked_cached_property
from cartloom.functions.numbers import sum_columns, reaches_share
from cartloom.operators.baskets import BASKET_KEY, Baskets, to_basket_items
from cartloom.operators.rules import (
    CORE_MEASURES,
    all_measures,
    has_support,
    pair_rules,
    rank_consequents,
    filter_by_support,
)
from cartloom.operators.vocabulary import CooccurrenceMatrix
from cartloom.plans.mining.miner import Miner
from cartloom.plans.segmentation.assignments import segments_or_regions
from cartloom.sources.scratch import materialize
from cartloom.sources.store import TableStore

RANKED_SEGMENT_RULES = "ranked_segment_rules"
SEGMENT_SUMMARY = "segment_rule_summary"


class SegmentMiner:
    """Mines the most frequent products of each segment. Small segments need a higher support.

    ``segments`` maps ``customer_id`` to ``segment``; by default a segment is a macro-region.
    """

    def __init__(self, miner: Miner, segments: DataFrame | None = None) -> None:
        self._warehouse = miner.warehouse
        self._settings = miner.settings
        self._segments = segments_or_regions(miner.warehouse, segments)
        lines = miner.warehouse.product_lines("customer_id")
        # Each order has one customer, so deduplication can reuse the join's partitioning.
        basket_items = lines.join(self._segments, "customer_id", "left").distinct()
        self._members = materialize(
            basket_items.selectExpr(
                "segment AS scope", "order_id AS basket", "product_id AS item"
            )
        )
        self._all_baskets = Baskets(self._members.where("scope IS NOT NULL"))

    def pooled(self) -> Miner:
        """Return a miner over all orders, segmented or not, reusing the materialized baskets."""
        baskets = Baskets(to_basket_items(self._members, "basket", "item"))
        return Miner(self._warehouse, self._settings, baskets)

    @locked_cached_property
    def _itemsets(self) -> DataFrame:
        min_baskets = self._settings.min_repeats
        max_products = self._settings.products_per_segment
        baskets = self._all_baskets.with_frequent_items(min_baskets, max_products)
        return materialize(
            CooccurrenceMatrix.of_members(baskets.members).itemsets(min_baskets)
        )

    def _basket_counts(self) -> DataFrame:
        """Return the basket count ``n`` per segment (``scope``), including empty segments."""
        orders = (
            self._all_baskets.members.select(*BASKET_KEY)
            .distinct()
            .select("scope", F.lit(1))
        )
        rows = orders.union(self._segments.select("segment", F.lit(0))).toDF(
            "scope", "n"
        )
        return materialize(rows.groupBy("scope").agg(F.sum("n").alias("n")))

    def _frequent_itemsets(self) -> DataFrame:
        min_support = self._settings.product_support
        min_baskets = self._settings.min_repeats
        return filter_by_support(self._itemsets, min_support, min_baskets)

    def rules(self) -> DataFrame:
        """Return the rules of all segments, with the segment in ``scope``."""
        return pair_rules(self._frequent_itemsets(), self._settings.min_confidence)

    def measured_rules(self) -> DataFrame:
        """Return the rules of each ``segment`` with all interest measures."""
        columns = [F.col("scope").alias("segment"), *all_measures()]
        return self.rules().select(columns)

    def ranked_rules(self) -> DataFrame:
        """Return the ranked rules in the schema that the recommenders expect."""
        return rank_consequents(self.rules()).selectExpr(
            "scope AS segment",
            "antecedent AS query_item",
            "consequent AS recommended_item",
            "rank",
            *CORE_MEASURES,
        )

    def summary(self) -> DataFrame:
        """Return each segment's minimum support and basket, product, itemset and rule counts.

        Segments with no rules are included.
        """
        itemsets, basket_counts = run_in_parallel(
            self._segments.sparkSession, lambda: self._itemsets, self._basket_counts
        )
        n_both = F.col("n_both")
        settings = self._settings
        singleton = F.expr("item_a = item_b")
        frequent = has_support(settings.product_support, settings.min_repeats)
        confidence_checks = (
            reaches_share(n_both, F.col(n), settings.min_confidence)
            for n in ("n_a", "n_b")
        )
        summary = (
            itemsets.unionByName(basket_counts, allowMissingColumns=True)
            .groupBy(F.col("scope").alias("segment"))
            .agg(
                F.sum("n").alias("baskets_before"),
                F.zeroifnull(F.max("n_baskets")).alias("baskets_after"),
                F.count_if(singleton).alias("products_kept"),
                F.count_if(frequent).alias("frequent_itemsets"),
                sum_columns(
                    F.count_if(frequent & ~singleton & check)
                    for check in confidence_checks
                ).alias("n_rules"),
            )
        )
        adaptive_support = F.try_divide(
            F.lit(self._settings.min_repeats), "baskets_after"
        )
        min_support = F.greatest(
            adaptive_support, F.lit(self._settings.product_support)
        )
        return summary.withColumn(
            "min_support", F.when(F.col("baskets_after") > 0, min_support)
        )


def run_segment_mining(
    miner: Miner, output: TableStore, segments: DataFrame | None = None
) -> DataFrame:
    """Publish segment rules with all measures, their ranking and a summary; return the ranking."""
    segment_miner = SegmentMiner(miner, segments)
    with output.transaction() as txn:
        txn.build_all(
            {
                "segment_rules": segment_miner.measured_rules,
                RANKED_SEGMENT_RULES: segment_miner.ranked_rules,
                SEGMENT_SUMMARY: segment_miner.summary,
            }
        )
    return txn.read(RANKED_SEGMENT_RULES)


def segment_rule_mining(spark: SparkSession, source: str) -> DataFrame:
    """Return ranked product rules for each macro-region."""
    return run_segment_mining(
        Miner.at(spark, source), TableStore.scratch(spark, "segment_rules")
    )


def segment_rule_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return basket, product, itemset and rule counts for each macro-region."""
    return SegmentMiner(Miner.at(spark, source)).summary()
