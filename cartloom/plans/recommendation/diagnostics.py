"""Diagnostics for low evaluation scores: rule coverage and the effect of data sparsity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.concurrency import run_in_parallel
from cartloom.functions.numbers import ratio_or_zero
from cartloom.operators.frames import create_inline_table, union_all
from cartloom.plans.mining.miner import Miner
from cartloom.plans.mining.segments import SegmentMiner
from cartloom.plans.recommendation.evaluation import Evaluation, model_warehouse
from cartloom.plans.recommendation.handoff import MinedRuleProvider
from cartloom.plans.recommendation.history import MODEL_COLUMNS, PurchaseHistory
from cartloom.plans.warehouse.model import Warehouse
from cartloom.plans.warehouse.subset import multi_product_orders
from cartloom.sources.scratch import materialize, materialize_counted
from cartloom.sources.store import TableStore

FULL = "Full Dataset"
MULTI_ITEM = "Multi-Item Orders Only"


def run_multi_item_experiment(warehouse: Warehouse, output: TableStore) -> DataFrame:
    """Mine and evaluate on multi-product orders, and publish a comparison with the full dataset.

    The subset's rules, order counts and comparison are stored under ``multi_item``.
    """
    subset_store = TableStore(output.spark, f"{output.location}/multi_item")

    def evaluate_subset() -> DataFrame:
        facts = warehouse.facts(*MODEL_COLUMNS)
        subset_orders, n_subset_orders = materialize_counted(
            multi_product_orders(facts)
        )
        subset = warehouse.with_facts(
            materialize(facts.join(subset_orders, "order_id", "left_semi"))
        )
        comparison = Evaluation(
            subset, MinedRuleProvider(subset, subset_store.location)
        ).comparison()
        order_summary = facts.agg(
            F.lit(n_subset_orders).cast("bigint").alias("orders_kept"),
            (F.count_distinct("order_id") - n_subset_orders).alias("orders_dropped"),
        )
        with subset_store.transaction() as transaction:
            transaction.write_all(
                {"comparison": comparison, "order_summary": order_summary}
            )
        return transaction.read("comparison")

    comparisons = run_in_parallel(
        output.spark, Evaluation(warehouse).comparison, evaluate_subset
    )
    combined = union_all(
        comparison.select(F.lit(name).alias("experiment"), "*")
        for name, comparison in zip((FULL, MULTI_ITEM), comparisons, strict=True)
    )
    return output.publish("full_vs_multi_item", combined)


def multi_item_experiment(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate on all orders and on multi-product orders to isolate the effect of sparsity."""
    output = TableStore.scratch(spark, "experiment")
    return run_multi_item_experiment(model_warehouse(spark, source), output)


def rule_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Compute train catalogue coverage and user coverage for each set of product rules."""
    warehouse = model_warehouse(spark, source)
    miner = Miner(warehouse)
    history = PurchaseHistory(warehouse)
    miners = {
        "product": miner.product_rules,
        "segment": lambda: SegmentMiner(miner).rules(),
        "lifetime": miner.lifetime_rules,
    }
    *rule_sets, all_users, catalogue = run_in_parallel(
        spark, *miners.values(), lambda: history.users, lambda: history.sales
    )
    rules = union_all(
        rule_set.select(
            F.lit(name).alias("rule_set"), "scope", F.col("antecedent").alias("item")
        )
        for name, rule_set in zip(miners, rule_sets, strict=True)
    )
    antecedent_counts = materialize(rules.groupBy("rule_set", "scope", "item").count())
    item_coverage = (
        antecedent_counts.join(catalogue, "item", "left")
        .groupBy("rule_set")
        .agg(
            F.sum("count").alias("n_rules"),
            F.count_distinct("item").alias("n_query_items"),
            F.count_distinct(F.when(F.col("score") > 0, F.col("item"))).alias(
                "in_catalogue"
            ),
        )
    )
    train_users = all_users.where("last_item IS NOT NULL")
    user_counts = (
        history.with_segment(train_users, "last_account", None)
        .groupBy(F.col("last_item").alias("item"), "segment")
        .agg(F.count("*").alias("n_users"))
    )
    user_coverage = (
        antecedent_counts.join(user_counts, "item")
        .where("rule_set != 'segment' OR scope = segment")
        .groupBy("rule_set")
        .agg(F.sum("n_users").alias("matched_users"))
    )
    n_products, n_users = (
        df.agg(F.count("*")).scalar() for df in (catalogue, train_users)
    )
    return (
        create_inline_table(spark, [(name,) for name in miners], "rule_set string")
        .join(item_coverage, "rule_set", "left")
        .join(user_coverage, "rule_set", "left")
        .fillna(0)
        .select(
            "rule_set",
            "n_rules",
            "n_query_items",
            ratio_or_zero(F.col("in_catalogue"), n_products).alias("catalog_share"),
            "matched_users",
            ratio_or_zero(F.col("matched_users"), n_users).alias("user_share"),
        )
    )
