"""Providers of ranked association rules and customer segments for the recommenders."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from cartloom.concurrency import locked_cached_property
from cartloom.plans.mining.handoff import PRODUCT, RANKED_RULES, rank_rule_set
from cartloom.plans.mining.miner import Miner
from cartloom.plans.mining.segments import RANKED_SEGMENT_RULES, SegmentMiner
from cartloom.plans.warehouse.model import Warehouse
from cartloom.sources.store import TableStore


class RuleProvider(Protocol):
    """Interface for supplying rule mining and segmentation outputs to the recommenders."""

    segments: DataFrame | None
    """Maps ``customer_id`` to the ``segment`` used by the segment rules; None for macro-regions."""

    def general_rules(self) -> DataFrame:
        """Return the ranked rules mined from all orders."""

    def segment_rules(self) -> DataFrame:
        """Return the ranked rules for each segment."""


@dataclass(frozen=True)
class StoredRuleProvider:
    """Reads the rules published to ``store`` by the global and segment mining jobs."""

    store: TableStore
    segments: DataFrame | None = None

    def general_rules(self) -> DataFrame:
        return self.store.read(RANKED_RULES)

    def segment_rules(self) -> DataFrame:
        return self.store.read(RANKED_SEGMENT_RULES)


@dataclass(frozen=True)
class MinedRuleProvider:
    """Mines each set of product rules on demand and stores it under ``location``.

    Set ``both`` when global and segment rules are both needed, so they share one basket table.
    """

    warehouse: Warehouse
    location: str
    segments: DataFrame | None = None
    both: bool = True

    def general_rules(self) -> DataFrame:
        miner = self._by_segment.pooled() if self.both else Miner(self.warehouse)
        return self._publish(
            RANKED_RULES, rank_rule_set(miner.product_rules(), PRODUCT)
        )

    def segment_rules(self) -> DataFrame:
        return self._publish(RANKED_SEGMENT_RULES, self._by_segment.ranked_rules())

    @locked_cached_property
    def _by_segment(self) -> SegmentMiner:
        return SegmentMiner(Miner(self.warehouse), self.segments)

    def _publish(self, name: str, rules: DataFrame) -> DataFrame:
        return TableStore(self.warehouse.spark, f"{self.location}/{name}").publish(
            name, rules
        )
