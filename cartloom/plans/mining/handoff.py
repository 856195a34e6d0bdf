"""The end-to-end mining job and the ranked rule tables it publishes for the recommenders."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.concurrency import run_in_parallel
from cartloom.operators.frames import create_inline_table, union_all
from cartloom.operators.rules import CORE_MEASURES, all_measures, rank_consequents
from cartloom.plans.mining.baskets import size_summary
from cartloom.plans.mining.conditional import HolidayStudy
from cartloom.plans.mining.miner import Miner
from cartloom.plans.mining.segments import RANKED_SEGMENT_RULES, SegmentMiner
from cartloom.plans.warehouse.model import Warehouse
from cartloom.plans.warehouse.tables import CATEGORY_NAMES
from cartloom.sources.scratch import materialize
from cartloom.sources.store import TableStore

RANKED_RULES = "ranked_rules"
PRODUCT, CATEGORY = "product", "category"
# The item type of each exported rule set, keyed by output table.
BASKET_TYPES = {
    "category_rules": CATEGORY,
    "product_rules": PRODUCT,
    "conditional_category_rules": CATEGORY,
}
HANDOFF_COLUMNS = [
    "basket_type",
    "condition",
    "segment",
    "query_item",
    "recommended_item",
    "rank",
    *CORE_MEASURES,
]


def rank_rule_set(rules: DataFrame, basket_type: str) -> DataFrame:
    """Rank one rule set per condition and query item."""
    return rank_consequents(rules).select(
        F.lit(basket_type).alias("basket_type"),
        F.col("scope").alias("condition"),
        F.col("antecedent").alias("query_item"),
        F.col("consequent").alias("recommended_item"),
        "rank",
        *CORE_MEASURES,
    )


def run_rule_mining(miner: Miner, output: TableStore) -> DataFrame:
    """Mine category, product and calendar-conditioned rules, and return them ranked.

    One transaction publishes the ranked rules and CSV exports of those rules, each rule set with
    all measures, the basket sizes, the threshold grids, the holiday study and an output inventory.
    """
    spark, study = output.spark, HolidayStudy(miner)
    with output.transaction() as txn:

        def export(name: str, build: Callable[[], DataFrame]) -> None:
            txn.export(name, build())

        def export_rules() -> None:
            rule_sets = _mine_rule_sets(miner, study)
            ranked = txn.write(RANKED_RULES, _rank_rule_sets(rule_sets))
            measures = [F.col("scope").alias("condition"), *all_measures()]
            tables = {
                name: rules.select(*measures) for name, rules in rule_sets.items()
            }
            tables[f"{RANKED_RULES}_csv"] = ranked
            run_in_parallel(
                spark, *(partial(txn.export, *table) for table in tables.items())
            )

        run_in_parallel(
            spark,
            export_rules,
            partial(export, "basket_size_summary", partial(size_summary, miner)),
            partial(export, "product_threshold_trials", miner.product_trials),
            partial(export, "category_sensitivity_sweep", miner.category_sweep),
            partial(export, "holiday_category_mix", study.mix),
            partial(export, "holiday_gate", lambda: study.gate),
        )
        inventory = [
            (name, table.rows, len(table.columns), ", ".join(table.columns))
            for name, table in sorted(txn.tables.items())
            if name != "inventory"
        ]
        schema = "output string, n_rows bigint, n_columns int, columns string"
        txn.export("inventory", create_inline_table(spark, inventory, schema))
    return txn.read(RANKED_RULES)


def _mine_rule_sets(miner: Miner, study: HolidayStudy) -> dict[str, DataFrame]:
    rule_sets = run_in_parallel(
        miner.warehouse.spark,
        lambda: materialize(miner.category_rules()),
        miner.product_rules,
        lambda: materialize(study.conditional_rules()),
    )
    return dict(zip(BASKET_TYPES, rule_sets, strict=True))


def _rank_rule_sets(rule_sets: dict[str, DataFrame]) -> DataFrame:
    ranked = (
        rank_rule_set(rules, BASKET_TYPES[name]) for name, rules in rule_sets.items()
    )
    return union_all(ranked).where("query_item != '' AND recommended_item != ''")


def run_rule_export(
    warehouse: Warehouse, rule_store: TableStore, output: TableStore
) -> DataFrame:
    """Merge the stored general and segment rules, and enrich both items with category details."""
    snapshot = rule_store.snapshot()
    general_rules = snapshot.read(RANKED_RULES).withColumn(
        "segment", F.lit(None).cast("string")
    )
    segment_rules = snapshot.read(RANKED_SEGMENT_RULES).withColumns(
        {"basket_type": F.lit(PRODUCT), "condition": F.lit("segment")}
    )
    combined = (
        general_rules.unionByName(segment_rules).select(*HANDOFF_COLUMNS).distinct()
    )
    with output.transaction() as txn:
        enriched = txn.write("combined_rules", combined)
        products = materialize(_get_product_details(warehouse, enriched))
        for side in ("query", "recommended"):
            columns = [
                f"{side}_category",
                f"{side}_category_english",
                f"{side}_category_group",
            ]
            joined = enriched.join(
                products.toDF(f"{side}_item", *columns), f"{side}_item", "left"
            )
            enriched = joined.select(*enriched.columns, *columns)
        return txn.write("readable_rules", enriched)


def _get_product_details(warehouse: Warehouse, rules: DataFrame) -> DataFrame:
    """Return the ID, both category names and group name of the few products in ``rules``."""
    product_ids = rules.selectExpr(
        "explode(array(query_item, recommended_item)) AS product_id"
    )
    groups = warehouse.dimension("dim_category_group")
    return (
        warehouse.product_categories()
        .join(product_ids, "product_id", "left_semi")
        .join(groups, F.col("category_group_id") == F.col("group_id"), "left")
        .select("product_id", *CATEGORY_NAMES, "group_name")
    )


def association_rule_mining(spark: SparkSession, source: str) -> DataFrame:
    """Run the full mining job and return the ranked category, product and calendar rules."""
    return run_rule_mining(Miner.at(spark, source), TableStore.scratch(spark, "rules"))


def readable_rule_handoff(spark: SparkSession, source: str) -> DataFrame:
    """Return general and segment rules in one table, with each product's category and group."""
    miner = Miner.at(spark, source)
    store = TableStore.scratch(spark, "rules")
    with store.transaction() as txn:
        run_in_parallel(
            spark,
            lambda: txn.write(
                RANKED_RULES,
                _rank_rule_sets(_mine_rule_sets(miner, HolidayStudy(miner))),
            ),
            lambda: txn.write(RANKED_SEGMENT_RULES, SegmentMiner(miner).ranked_rules()),
        )
    return run_rule_export(miner.warehouse, store, store)
