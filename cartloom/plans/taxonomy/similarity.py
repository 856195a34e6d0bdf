"""Leaf category similarity based on co-occurrence in orders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.concurrency import run_in_parallel
from cartloom.functions.numbers import cosine_from_counts, ratio_or_zero
from cartloom.operators.baskets import GLOBAL_SCOPE, Baskets
from cartloom.operators.cooccurrence import (
    both_directions,
    count_pairs,
    generate_basket_pairs,
)
from cartloom.operators.frames import union_all
from cartloom.operators.hierarchy import ward_hierarchy
from cartloom.plans.warehouse.tables import is_delivered
from cartloom.sources.extracts import Extracts
from cartloom.sources.scratch import materialize

MEASURES = ("cosine", "jaccard")
CATEGORY_PAIR = ["category_a", "category_b"]


def product_categories(products: DataFrame) -> DataFrame:
    """Return ``product_id`` and ``category`` for raw products with a non-empty category."""
    categorised = products.where(F.col("product_category_name") != "")
    return categorised.select(
        "product_id", F.col("product_category_name").alias("category")
    )


def order_categories(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return ``order_id`` and ``category`` for delivered order lines, regardless of freight."""
    delivered = items.join(orders.where(is_delivered()).select("order_id"), "order_id")
    return delivered.join(product_categories(products), "product_id").select(
        "order_id", "category"
    )


class CoPurchases:
    """Co-purchase counts and similarities for the leaf categories in delivered orders."""

    def __init__(self, extracts: Extracts) -> None:
        self.spark = extracts.spark
        lines = order_categories(
            extracts["raw_orders"],
            extracts["raw_order_items"],
            extracts["raw_products"],
        )
        baskets = Baskets.of(lines, "order_id", "category").with_frequent_items(1)
        self._singles = baskets.items
        self.categories = baskets.items.select(F.col("item").alias("category"))
        """Categories with at least one purchase."""
        counts = count_pairs(baskets, lambda pair: pair.n_both > 0).drop("scope")
        self.pairs = materialize(
            counts.withColumnsRenamed(
                {"item_a": CATEGORY_PAIR[0], "item_b": CATEGORY_PAIR[1]}
            )
        )
        """Co-purchased category pairs with ``n_a``, ``n_b``, ``n_both`` and ``n_baskets``."""

    def similarities(self) -> DataFrame:
        """Compute counts, cosine and Jaccard for all category pairs, co-purchased or not."""
        pair_counts = self.pairs.select(*CATEGORY_PAIR, "n_both")
        all_pairs = (
            self._every_pair()
            .join(pair_counts, CATEGORY_PAIR, "left")
            .fillna({"n_both": 0})
        )
        return all_pairs.withColumns(_similarity_measures())

    def profile_similarities(self) -> DataFrame:
        """Compare all category pairs by co-purchase vector (cosine) and neighbor set (Jaccard)."""
        edges = self.pairs.select(
            F.inline(
                both_directions(
                    {"category": CATEGORY_PAIR[0], "neighbor": CATEGORY_PAIR[1]}
                )
            ),
            F.col("n_both").cast("double").alias("weight"),
        )
        profiles = edges.groupBy("category").agg(
            F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"),
            F.count("*").alias("degree"),
        )
        neighbor_baskets = edges.toDF("item", "basket", "weight").withColumn(
            "scope", F.lit(GLOBAL_SCOPE)
        )
        overlaps = (
            generate_basket_pairs(neighbor_baskets)
            .groupBy(
                F.col("a.item").alias(CATEGORY_PAIR[0]),
                F.col("b.item").alias(CATEGORY_PAIR[1]),
            )
            .agg(
                F.sum(F.expr("a.weight * b.weight")).alias("dot"),
                F.count("*").alias("shared"),
            )
        )
        intersection_size = F.coalesce("shared", F.lit(0))
        union_size = F.col("degree_a") + F.col("degree_b") - intersection_size
        return (
            self._every_pair()
            .join(overlaps, CATEGORY_PAIR, "left")
            .join(
                profiles.toDF(CATEGORY_PAIR[0], "norm_a", "degree_a"),
                CATEGORY_PAIR[0],
                "left",
            )
            .join(
                profiles.toDF(CATEGORY_PAIR[1], "norm_b", "degree_b"),
                CATEGORY_PAIR[1],
                "left",
            )
            .select(
                *CATEGORY_PAIR,
                ratio_or_zero(F.col("dot"), F.expr("norm_a * norm_b")).alias(
                    "profile_cosine"
                ),
                intersection_size.alias("shared_neighbors"),
                ratio_or_zero(intersection_size, union_size).alias("neighbor_jaccard"),
            )
        )

    def hierarchy(self, measure: str) -> DataFrame:
        """Compute the Ward linkage of the categories, using 1 - similarity as the distance."""
        return ward_hierarchy(
            self.categories,
            self.pairs.select(*CATEGORY_PAIR, _similarity_measures()[measure]),
        )

    def _every_pair(self) -> DataFrame:
        """Generate all category pairs in blocks. Output size depends only on the category count."""
        pairs = generate_basket_pairs(self._singles.withColumn("basket", F.lit(0)))
        return pairs.select("a.item", "b.item", "a.n", "b.n").toDF(
            *CATEGORY_PAIR, "n_a", "n_b"
        )


def _similarity_measures() -> dict[str, Column]:
    n_both = F.col("n_both")
    n_a = F.col("n_a")
    n_b = F.col("n_b")
    return {
        "cosine": cosine_from_counts(n_both, n_a, n_b),
        "jaccard": n_both / (n_a + n_b - n_both),
    }


def category_similarity(spark: SparkSession, source: str) -> DataFrame:
    """Compute co-purchase counts and cosine and Jaccard similarity for all leaf category pairs."""
    return CoPurchases(Extracts(spark, source)).similarities()


def category_profile_similarity(spark: SparkSession, source: str) -> DataFrame:
    """Compare the co-purchase profiles of all leaf category pairs, co-purchased or not."""
    return CoPurchases(Extracts(spark, source)).profile_similarities()


def category_merge_tree(spark: SparkSession, source: str) -> DataFrame:
    """Return the Ward linkage of leaf categories for each measure, for plotting a dendrogram."""
    copurchases = CoPurchases(Extracts(spark, source))
    trees = run_in_parallel(
        spark, *(partial(copurchases.hierarchy, measure) for measure in MEASURES)
    )
    return union_all(
        tree.select(
            F.lit(measure).alias("measure"),
            F.col("step").cast("int"),
            F.col("left").alias("left_cluster"),
            F.col("right").alias("right_cluster"),
            "height",
            F.col("size").cast("int").alias("n_categories"),
        )
        for measure, tree in zip(MEASURES, trees, strict=True)
    )
