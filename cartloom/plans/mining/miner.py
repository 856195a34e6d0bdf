"""Baskets and rule sets for a warehouse. Shared results are computed lazily and cached."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.concurrency import locked_cached_property
from cartloom.functions.dates import in_peak_shopping_period
from cartloom.operators import rules
from cartloom.operators.baskets import GLOBAL_SCOPE, Baskets
from cartloom.operators.frames import create_inline_table
from cartloom.operators.itemsets import apriori_pairs, frequent_items_and_pairs
from cartloom.operators.vocabulary import CooccurrenceMatrix
from cartloom.plans.warehouse.model import Warehouse, open_warehouse
from cartloom.sources.scratch import materialize

# The calendar attributes that category rules can be conditioned on.
CALENDAR_ATTRIBUTES = (
    "is_holiday",
    "season",
    "quarter",
    "monthnumber",
    "is_weekend",
    "payday_window",
    "peak_shopping",
)


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for all rule sets. Support and confidence values are fractions of baskets."""

    min_confidence: float = 0.05
    category_support: float = 0.0001
    product_support: float = 0.0003
    min_product_baskets: int = 50
    """Products in fewer baskets than this are filtered out before product mining."""

    trial_supports: tuple[float, ...] = (0.001, 0.0008, 0.0005, 0.0003, 0.0002)
    trial_confidences: tuple[float, ...] = (0.05, 0.08, 0.10)
    max_useful_rules: int = 300
    """Product thresholds that yield more rules than this are selected only as a fallback."""

    sweep_supports: tuple[float, ...] = (0.0001, 0.0005, 0.001, 0.005, 0.01, 0.02)
    sweep_confidences: tuple[float, ...] = (0.05, 0.1, 0.3, 0.5, 0.7)

    min_holiday_baskets: int = 5000
    min_condition_baskets: int = 100

    products_per_segment: int = 500
    min_repeats: int = 2
    """Minimum basket count for segment rules and bundles, regardless of population size."""


class Miner:
    """Builds a warehouse's product, category and lifetime baskets and mines their general rules.

    Pass ``stored_baskets`` to reuse product baskets that another job has already built.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        settings: MiningSettings | None = None,
        stored_baskets: Baskets | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.settings = settings or MiningSettings()
        self._stored_baskets = stored_baskets

    @classmethod
    def at(cls, spark: SparkSession, source: str) -> Miner:
        """Create a miner with default settings for the warehouse or extracts at ``source``."""
        return cls(open_warehouse(spark, source))

    @locked_cached_property
    def product_baskets(self) -> Baskets:
        """One basket of products per order."""
        if self._stored_baskets is not None:
            return self._stored_baskets
        return Baskets.of(self.warehouse.product_lines(), "order_id", "product_id")

    @locked_cached_property
    def frequent_product_baskets(self) -> Baskets:
        """Product baskets with infrequent products filtered out."""
        return self.product_baskets.with_frequent_items(
            self.settings.min_product_baskets
        )

    @locked_cached_property
    def _category_patterns(self) -> DataFrame:
        """Order counts by category group set and calendar attributes, for all category mining."""
        groups = F.sort_array(F.collect_set("group_name")).alias("items")
        lines = self.warehouse.category_lines("orderdate")
        baskets = self.warehouse.with_calendar(
            lines.groupBy("order_id", "orderdate").agg(groups), keep_outside=True
        )
        baskets = baskets.withColumn(
            "peak_shopping", in_peak_shopping_period(F.col("orderdate"))
        )
        return materialize(baskets.groupBy("items", *CALENDAR_ATTRIBUTES).count())

    def category_baskets(self, condition: Column | None = None) -> DataFrame:
        """Return ``scope``, ascending group names as ``items``, and the order ``count``.

        ``condition`` derives each order's scope from :data:`CALENDAR_ATTRIBUTES`. If it is given,
        orders dated outside the calendar are excluded.
        """
        patterns = self._category_patterns
        if condition is None:
            return patterns.select(F.lit(GLOBAL_SCOPE).alias("scope"), "items", "count")
        return patterns.dropna(subset=CALENDAR_ATTRIBUTES).select(
            condition.alias("scope"), "items", "count"
        )

    def category_rules(self, condition: Column | None = None) -> DataFrame:
        """Mine rules between category groups, overall or per ``condition`` with enough baskets."""
        pairs = CooccurrenceMatrix.of_arrays(self.category_baskets(condition)).pairs()
        if condition is not None:
            pairs = pairs.where(
                F.col("n_baskets") >= self.settings.min_condition_baskets
            )
        frequent_pairs = rules.filter_by_support(pairs, self.settings.category_support)
        return rules.pair_rules(frequent_pairs, self.settings.min_confidence)

    def category_sweep(self) -> DataFrame:
        """Return the category rule count and mean lift over a grid of thresholds."""
        supports = self.settings.sweep_supports
        confidences = self.settings.sweep_confidences
        pairs = CooccurrenceMatrix.of_arrays(self.category_baskets()).pairs()
        candidate_rules = rules.pair_rules(pairs, min(confidences))
        return rules.threshold_sweep(candidate_rules, supports, confidences)

    @locked_cached_property
    def _trial_itemsets(self) -> DataFrame:
        min_support = min(self.settings.trial_supports)
        return materialize(
            frequent_items_and_pairs(self.frequent_product_baskets, min_support)
        )

    @locked_cached_property
    def _trials(self) -> list[rules.ThresholdTrial]:
        """Grid search results, computed in one pass over the itemsets at the lowest support."""
        supports = self.settings.trial_supports
        confidences = self.settings.trial_confidences
        return rules.threshold_trials(self._trial_itemsets, supports, confidences)

    @property
    def product_thresholds(self) -> rules.ThresholdTrial:
        """The trial selected by :func:`~cartloom.operators.rules.best_trial`."""
        return rules.best_trial(self._trials, self.settings.max_useful_rules)

    def product_trials(self) -> DataFrame:
        """Return each trial's itemset count, rule count, mean lift and ``selected`` flag."""
        selected_trial = self.product_thresholds
        settings = self.settings
        return create_inline_table(
            self.warehouse.spark,
            [(*trial, trial is selected_trial) for trial in self._trials],
            f"min_support {rules.threshold_type(settings.trial_supports)},"
            f" min_confidence {rules.threshold_type(settings.trial_confidences)},"
            " frequent_itemsets bigint, n_rules bigint, average_lift double, selected boolean",
        )

    def product_rules(self) -> DataFrame:
        """Mine rules between products at the automatically selected thresholds."""
        thresholds = self.product_thresholds
        frequent_itemsets = rules.filter_by_support(
            self._trial_itemsets, thresholds.min_support
        )
        return rules.pair_rules(frequent_itemsets, thresholds.min_confidence)

    def lifetime_baskets(self) -> Baskets:
        """Build one basket per unique customer from their full purchase history."""
        purchases = self.warehouse.facts(
            "customer_id", "product_id", may_repeat=True
        ).join(self.warehouse.customer_users(), "customer_id")
        return Baskets.of(purchases, "customer_unique_id", "product_id")

    def lifetime_rules(self, stored_baskets: Baskets | None = None) -> DataFrame:
        """Mine product rules from :meth:`lifetime_baskets`, reusing ``stored_baskets`` if given."""
        all_baskets = stored_baskets or self.lifetime_baskets()
        baskets = all_baskets.with_frequent_items(self.settings.min_product_baskets)
        pairs = apriori_pairs(baskets, self.settings.product_support)
        return rules.pair_rules(pairs, self.settings.min_confidence)
