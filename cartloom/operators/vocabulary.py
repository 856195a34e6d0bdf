"""Item and pair counts in a single pass, for baskets drawn from a small vocabulary.

Category groups or a fixed number of top products don't grow with sales. Each basket is therefore a
short array regardless of its line count, and the count table of each scope is bounded too.
For high-cardinality items, use :mod:`cartloom.operators.cooccurrence` instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartloom.operators.baskets import BASKET_KEY


@dataclass(frozen=True)
class CooccurrenceMatrix:
    """The upper triangle of each scope's item-by-item matrix of basket counts.

    ``cells`` has the columns ``scope``, ``item_a`` <= ``item_b``, ``n_both`` and ``n_first``. On
    the diagonal, ``n_first`` counts the baskets in which the item sorts first.
    """

    cells: DataFrame

    @classmethod
    def of_arrays(cls, baskets: DataFrame) -> CooccurrenceMatrix:
        """Build the matrix from rows of ``scope``, ascending ``items`` and basket ``count``."""
        exploded = baskets.select("*", F.posexplode("items").alias("place", "item_a"))
        remaining_items = F.slice("items", F.col("place") + 1, F.size("items"))
        first_item_count = F.expr("if(place = 0 AND item_a = item_b, count, 0)")
        return cls(
            exploded.withColumn("item_b", F.explode(remaining_items))
            .groupBy("scope", "item_a", "item_b")
            .agg(
                F.sum("count").alias("n_both"), F.sum(first_item_count).alias("n_first")
            )
        )

    @classmethod
    def of_members(cls, basket_items: DataFrame) -> CooccurrenceMatrix:
        """Build the matrix from rows of ``scope``, ``basket`` and ``item``, ignoring duplicates."""
        items = F.sort_array(F.collect_set("item")).alias("items")
        return cls.of_arrays(
            basket_items.groupBy(*BASKET_KEY).agg(items, F.lit(1).alias("count"))
        )

    def totals(self) -> DataFrame:
        """Return the basket count ``n_baskets`` for each ``scope``."""
        return self.cells.groupBy("scope").agg(F.sum("n_first").alias("n_baskets"))

    def items(self) -> DataFrame:
        """Return the basket count ``n`` for each ``scope`` and ``item``."""
        diagonal = self.cells.where("item_a = item_b")
        return diagonal.selectExpr("scope", "item_a AS item", "n_both AS n")

    def itemsets(self, min_baskets: int = 1) -> DataFrame:
        """Return the :meth:`pairs` in at least ``min_baskets`` baskets, plus all self-pairs."""
        item_count = F.max(F.expr("if(item_a = item_b, n_both, NULL)"))
        filtered = self.cells.where(
            F.expr("item_a = item_b") | (F.col("n_both") >= min_baskets)
        )
        return filtered.repartition("scope").select(
            "scope",
            "item_a",
            "item_b",
            item_count.over(Window.partitionBy("scope", "item_a")).alias("n_a"),
            item_count.over(Window.partitionBy("scope", "item_b")).alias("n_b"),
            "n_both",
            F.sum("n_first").over(Window.partitionBy("scope")).alias("n_baskets"),
        )

    def pairs(self) -> DataFrame:
        """Return the counts for each pair of distinct items.

        Columns: ``scope``, ``item_a`` < ``item_b``, ``n_a``, ``n_b``, ``n_both`` and ``n_baskets``.
        """
        return self.itemsets().where("item_a < item_b")
