"""Non-personalised item-to-item recommendations for product pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.concurrency import run_in_parallel
from cartloom.functions.lists import reciprocal_rank_fusion
from cartloom.operators.frames import collect_sorted_list
from cartloom.operators.rules import rank_consequents
from cartloom.plans.mining.miner import Miner
from cartloom.plans.recommendation.components import LIST_LENGTH, RecommenderComponents
from cartloom.plans.recommendation.evaluation import model_warehouse
from cartloom.plans.recommendation.history import USER, PurchaseHistory
from cartloom.plans.recommendation.systems import count_lists, explode_recommendations


def related_products(
    spark: SparkSession, source: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Fuse rule, buyer and content neighbours by reciprocal rank for each train split product.

    Content neighbours need no sales history, so rarely sold seed products also get recommendations.
    Lists are not padded with best sellers.
    """
    warehouse = model_warehouse(spark, source)
    components = RecommenderComponents(PurchaseHistory(warehouse))

    def build_rule_neighbors() -> DataFrame:
        ranked = rank_consequents(Miner(warehouse).product_rules()).where(
            F.col("rank") <= k
        )
        return ranked.groupBy("antecedent").agg(
            collect_sorted_list("consequent", "rank")
        )

    def build_buyer_neighbors() -> DataFrame:
        return components.buyer_neighbors(k).select("source", "entries.item")

    def build_content_neighbors() -> DataFrame:
        sources, neighbors = components.trait_neighbors(k)
        other_items = F.array_remove("entries.item", F.col("item"))
        return sources.join(neighbors, "source").select("item", other_items)

    builders = {
        "rules": build_rule_neighbors,
        "buyers": build_buyer_neighbors,
        "content": build_content_neighbors,
    }
    neighbor_tables = run_in_parallel(spark, *builders.values())
    # Alias the seed product as "user" to reuse the per-user recommendation logic.
    candidates = components.history.sales.select(F.col("item").alias("user"))
    for name, table in zip(builders, neighbor_tables, strict=True):
        candidates = candidates.join(table.toDF("user", name), "user", "left")
    rankings = [F.coalesce(name, F.array()) for name in builders]
    recommendations = explode_recommendations(
        candidates, reciprocal_rank_fusion(rankings, k), "score", count_lists(rankings)
    )
    return recommendations.withColumnRenamed(USER, "seed_id")
