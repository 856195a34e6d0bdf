"""Comparison of the top association rules across calendar conditions and customer segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartloom.concurrency import run_in_parallel
from cartloom.operators.frames import union_all
from cartloom.operators.rules import CORE_MEASURES, RULE_KEY, rule_sort_order
from cartloom.operators.skew import fan_out
from cartloom.plans.mining.conditional import HOLIDAY, NON_HOLIDAY, TOP_RULES
from cartloom.plans.mining.miner import Miner
from cartloom.plans.mining.segments import SegmentMiner
from cartloom.sources.scratch import materialize
from cartloom.sources.store import TableStore

RULE_COMPARISON = "rule_comparison"

_CONDITION_KEY = ["family", "condition"]


def run_rule_comparison(
    miner: Miner,
    output: TableStore,
    segments: DataFrame | None = None,
    top_n: int = TOP_RULES,
) -> DataFrame:
    """Export a comparison of each condition's ``top_n`` rules across all conditions in its family.

    The three calendar families use category rules, and ``segments`` use product rules. Rank and
    measures are null where a rule was not found for a condition. Conditions with no rules are
    omitted.
    """
    calendar_families = {
        "holiday": F.when(F.col("is_holiday"), HOLIDAY).otherwise(NON_HOLIDAY),
        "season": F.col("season"),
        "shopping_window": F.when(F.col("peak_shopping"), "peak").otherwise("off_peak"),
    }
    calendar_rules, segment_rules = run_in_parallel(
        output.spark,
        lambda: {
            name: miner.category_rules(scope)
            for name, scope in calendar_families.items()
        },
        lambda: SegmentMiner(miner, segments).rules(),
    )
    rules = union_all(
        family_rules.withColumns({"family": F.lit(name), "condition": F.col("scope")})
        for name, family_rules in {**calendar_rules, "segment": segment_rules}.items()
    )
    lift, confidence, *tiebreakers = rule_sort_order()
    rank_window = Window.partitionBy(*_CONDITION_KEY).orderBy(
        lift, confidence, F.desc("n_both"), *tiebreakers
    )
    rank = F.row_number().over(rank_window).alias("rank")
    ranked = materialize(rules.select(*_CONDITION_KEY, *RULE_KEY, rank, *CORE_MEASURES))

    top_rules = (
        ranked.where(F.col("rank") <= top_n).select("family", *RULE_KEY).distinct()
    )
    rule_grid = fan_out(
        top_rules, ranked.where("rank = 1").select(_CONDITION_KEY), ["family"]
    )
    comparison = rule_grid.join(ranked, [*_CONDITION_KEY, *RULE_KEY], "left")
    with output.transaction() as txn:
        txn.export(f"{RULE_COMPARISON}_csv", txn.write(RULE_COMPARISON, comparison))
    return txn.read(RULE_COMPARISON)


def condition_rule_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare the top rules by holiday status, season, peak shopping period and macro-region."""
    return run_rule_comparison(
        Miner.at(spark, source), TableStore.scratch(spark, "comparison")
    )
