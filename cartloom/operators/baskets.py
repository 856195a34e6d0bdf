"""Baskets in long format: one row per basket and distinct item.

A basket is any set of items, such as an order's products or a customer's purchase history. Each
basket belongs to one *scope*, such as a season or a customer segment. All counts are grouped by
scope, so many populations can be mined in a single job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.concurrency import locked_cached_property
from cartloom.operators.ranking import top_n_per_large_group
from cartloom.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
)

GLOBAL_SCOPE = "all"
# Baskets with more items than this are "wide"; their pair counting is distributed across tasks.
WIDE_BASKET_THRESHOLD = 512

BASKET_KEY = ["scope", "basket"]
ITEM_KEY = ["scope", "item"]


def to_basket_items(
    rows: DataFrame, basket: str, item: str, scope: Column | str | None = None
) -> DataFrame:
    """Select ``scope``, ``basket`` and ``item``, dropping nulls. Defaults to the global scope."""
    scope = F.lit(GLOBAL_SCOPE) if scope is None else scope
    return rows.select(scope, basket, item).toDF(*BASKET_KEY, "item").dropna()


@dataclass(frozen=True)
class BasketStats:
    """Basket counts and the baskets that exceed the width threshold."""

    totals: DataFrame
    """``n_baskets`` per ``scope``."""
    wide: DataFrame
    """``scope``, ``basket`` and ``size`` of the wide baskets."""
    n_baskets: int
    n_members: int
    n_wide: int


class Baskets:
    """Baskets backed by deduplicated ``rows`` of ``scope``, ``basket`` and ``item``.

    If ``items`` (``scope``, ``item``, ``n``) is given, the baskets are filtered to those items.
    ``n_items`` is the number of items, if known.
    """

    def __init__(
        self,
        rows: DataFrame,
        items: DataFrame | None = None,
        wide: int = WIDE_BASKET_THRESHOLD,
        n_items: int | None = None,
    ) -> None:
        self._rows = rows
        self.wide = wide
        self.members = (
            rows if items is None else rows.join(items, ITEM_KEY, "left_semi")
        )
        self.items = (
            rows.groupBy(*ITEM_KEY).agg(F.count("*").alias("n"))
            if items is None
            else items
        )
        """``scope``, ``item`` and the number ``n`` of baskets that contain the item."""
        self.has_few_items = n_items is not None and n_items <= wide
        """Whether the item count is known to be too low for any basket to be wide."""

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        basket: str,
        item: str,
        scope: Column | str | None = None,
        wide: int = WIDE_BASKET_THRESHOLD,
    ) -> Baskets:
        """Build baskets from ``rows``, dropping duplicates and null scopes, baskets or items."""
        return cls(
            materialize(to_basket_items(rows, basket, item, scope).distinct()),
            wide=wide,
        )

    def with_frequent_items(
        self, min_baskets: int, top_n: int | None = None
    ) -> Baskets:
        """Keep items that occur in at least ``min_baskets`` baskets, dropping baskets left empty.

        ``top_n`` limits each scope to its most frequent items, breaking ties by ascending item.
        """
        items = self.items.where(F.col("n") >= min_baskets)
        if top_n is not None:
            items = top_n_per_large_group(
                items, ["scope"], [F.desc("n"), "item"], top_n
            ).drop("rank")
        items, n_items = materialize_counted(items)
        return Baskets(self._rows, items, self.wide, n_items)

    def members_of(self, item_subset: DataFrame) -> DataFrame:
        """Join the basket rows to ``item_subset``, a subset of :attr:`items`, adding its columns."""
        return self._rows.join(item_subset, ITEM_KEY)

    def sizes(self) -> DataFrame:
        """Return the ``size`` per ``scope`` and ``basket``."""
        return self.members.groupBy(*BASKET_KEY).agg(F.count("*").alias("size"))

    def wide_baskets(self) -> DataFrame | None:
        """Return the wide baskets from :attr:`census`, or None if there are none."""
        return (
            None if self.has_few_items or not self.census.n_wide else self.census.wide
        )

    def by_width(self, members: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``members`` into regular-basket and wide-basket rows (None if no basket is wide)."""
        wide = self.wide_baskets()
        if wide is None:
            return members, None
        wide_rows = materialize(
            members.join(wide, BASKET_KEY, "semi").select(*BASKET_KEY, "item")
        )
        return members.join(wide, BASKET_KEY, "anti"), wide_rows

    @locked_cached_property
    def census(self) -> BasketStats:
        """Count the baskets and identify the wide ones in a single pass."""
        wide_basket_id = F.when(F.col("size") > self.wide, F.col("basket")).alias(
            "basket"
        )
        grouped = self.sizes().groupBy("scope", wide_basket_id)
        counts, metrics = materialize_measured(
            grouped.agg(F.count("*").alias("n_baskets"), F.sum("size").alias("size")),
            n_baskets=F.coalesce(F.sum("n_baskets"), F.lit(0)),
            n_members=F.coalesce(F.sum("size"), F.lit(0)),
            n_wide=F.count("basket"),
        )
        totals = counts.select("scope", "n_baskets")
        if metrics["n_wide"]:
            totals = materialize(
                totals.groupBy("scope").agg(F.sum("n_baskets").alias("n_baskets"))
            )
        return BasketStats(
            totals, counts.dropna(subset="basket").drop("n_baskets"), **metrics
        )
