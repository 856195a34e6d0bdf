"""Association rules over all orders, threshold tuning, and reconciliation of three algorithms."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.concurrency import run_in_parallel
from cartloom.operators.frames import union_all
from cartloom.operators.itemsets import PAIR_MINERS
from cartloom.operators.rules import (
    CORE_MEASURES,
    RULE_KEY,
    all_measures,
    pair_rules,
    rank_consequents,
)
from cartloom.plans.mining.miner import Miner
from cartloom.sources.scratch import materialize
from cartloom.sources.store import TableStore


def merge_rule_tables(rules_by_algorithm: dict[str, DataFrame]) -> DataFrame:
    """Deduplicate rules, keeping the measures from the first listed algorithm that found each.

    ``n_miners`` counts the tables that contain a rule, and ``copies`` lists their measures.
    """
    all_rules = union_all(
        rules.select(
            *RULE_KEY,
            F.struct(
                F.lit(priority).alias("preference"),
                F.lit(algorithm).alias("algorithm"),
                F.struct(*CORE_MEASURES).alias("measures"),
            ).alias("copy"),
        )
        for priority, (algorithm, rules) in enumerate(rules_by_algorithm.items())
    )
    merged = all_rules.groupBy(*RULE_KEY).agg(
        F.sort_array(F.collect_list("copy")).alias("copies")
    )
    preferred = F.col("copies")[0]
    return merged.select(
        *RULE_KEY,
        *(preferred["measures"][name].alias(name) for name in CORE_MEASURES),
        F.size("copies").alias("n_miners"),
        preferred["algorithm"].alias("algorithm"),
        "copies",
    )


def run_miner_agreement(miner: Miner, output: TableStore) -> DataFrame:
    """Export each algorithm's product rules, report mismatches, and return the merged rules."""
    baskets = miner.frequent_product_baskets
    settings = miner.settings
    with output.transaction() as txn:

        def mine(algorithm: str) -> DataFrame:
            pairs = PAIR_MINERS[algorithm](baskets, settings.product_support)
            rules = materialize(
                pair_rules(pairs, settings.min_confidence).select(*all_measures())
            )
            txn.export(f"rules_{algorithm.lower().replace('-', '_')}", rules)
            return rules

        rule_sets = run_in_parallel(
            output.spark, *(partial(mine, name) for name in PAIR_MINERS)
        )
        merged = merge_rule_tables(dict(zip(PAIR_MINERS, rule_sets, strict=True)))
        n_variants = F.size(F.array_distinct("copies.measures"))
        mismatches = merged.where(
            (F.col("n_miners") < len(PAIR_MINERS)) | (n_variants > 1)
        )
        txn.write_all(
            {"merged_rules": merged.drop("copies"), "miner_differences": mismatches}
        )
    return txn.read("merged_rules")


def category_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return association rules between category groups, with all interest measures."""
    return Miner.at(spark, source).category_rules().select(*all_measures())


def category_sensitivity_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Return the category rule count and mean lift for each support and confidence threshold."""
    return Miner.at(spark, source).category_sweep()


def product_threshold_trials(spark: SparkSession, source: str) -> DataFrame:
    """Return the threshold grid search results for product baskets, flagging the selected trial."""
    return Miner.at(spark, source).product_trials()


def product_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return product-to-product rules at the selected thresholds, with all interest measures."""
    return Miner.at(spark, source).product_rules().select(*all_measures())


def lifetime_basket_rules(spark: SparkSession, source: str) -> DataFrame:
    """Rank product rules mined from customer purchase histories, which are denser than orders."""
    ranked = rank_consequents(Miner.at(spark, source).lifetime_rules())
    return ranked.select(
        *RULE_KEY, "rank", F.col("n_both").alias("n_users"), *CORE_MEASURES
    )


def miner_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Merge the product rules of three independent algorithms and count how many found each."""
    return run_miner_agreement(
        Miner.at(spark, source), TableStore.scratch(spark, "miners")
    )
