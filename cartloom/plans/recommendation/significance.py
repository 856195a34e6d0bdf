"""Paired significance tests for differences in precision between recommenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.operators.cooccurrence import explode_pairs
from cartloom.operators.hypothesis import bootstrap_intervals, signed_rank_tests
from cartloom.operators.sampling import DEFAULT_SEED
from cartloom.plans.recommendation.evaluation import Evaluation, model_warehouse
from cartloom.plans.recommendation.history import USER
from cartloom.plans.recommendation.systems import EXTENDED_SYSTEMS, HYBRID
from cartloom.sources.scratch import materialize
from cartloom.sources.store import TableStore

SYSTEM_PAIR = ["system_a", "system_b"]


def hit_differences(user_metrics: DataFrame) -> DataFrame:
    """Count users per hit ``difference`` for each system pair, with ``system_a`` first by name.

    Differences use integer hit counts, so equal differences in precision tie exactly.
    """
    scores = F.sort_array(F.collect_list(F.struct("system", "n_hits"))).alias("scores")
    score_counts = user_metrics.groupBy(USER).agg(scores).groupBy("scores").count()
    differences = explode_pairs(score_counts, "scores").selectExpr(
        "a.system AS system_a",
        "b.system AS system_b",
        "a.n_hits - b.n_hits AS difference",
        "count",
    )
    return differences.groupBy(*SYSTEM_PAIR, "difference").agg(
        F.sum("count").alias("count")
    )


def compare_system_pairs(user_metrics: DataFrame, k: int) -> DataFrame:
    """Compute the Wilcoxon signed-rank test and effect size on precision@k for each system pair."""
    return signed_rank_tests(hit_differences(user_metrics), SYSTEM_PAIR).select(
        *SYSTEM_PAIR,
        "n_pairs",
        "n_nonzero",
        (F.col("mean_diff") / k).alias("mean_diff"),
        "cliffs_delta",
        "w_statistic",
        "wilcoxon_p",
    )


def run_significance(
    user_metrics: DataFrame,
    output: TableStore,
    k: int,
    system: str = HYBRID.name,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish paired tests and bootstrap intervals for ``system`` against every other system."""
    is_system_a = F.col("system_a") == system
    other_system = F.when(is_system_a, F.col("system_b")).otherwise(F.col("system_a"))
    frequencies = materialize(
        hit_differences(user_metrics)
        .where(is_system_a | (F.col("system_b") == system))
        .select(
            F.concat(F.lit(f"{system} vs "), other_system).alias("comparison"),
            (F.when(is_system_a, 1).otherwise(-1) * F.col("difference")).alias(
                "difference"
            ),
            "count",
        )
    )
    test_results = signed_rank_tests(frequencies, ["comparison"]).join(
        bootstrap_intervals(frequencies, ["comparison"], seed), "comparison"
    )
    precision_columns = {
        name: F.col(name) / k for name in ("mean_diff", "ci_low", "ci_high")
    }
    report = test_results.withColumns(precision_columns).select(
        "comparison",
        "n_pairs",
        "mean_diff",
        "cliffs_delta",
        "wilcoxon_p",
        "ci_low",
        "ci_high",
    )
    return output.publish("significance", report)


def hybrid_significance(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Test whether the hybrid differs in precision from each other standard recommender."""
    evaluation = Evaluation(model_warehouse(spark, source))
    output = TableStore.scratch(spark, "significance")
    return run_significance(evaluation.per_user, output, evaluation.k, seed=seed)


def significance_all_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Run paired significance tests between all nine recommenders."""
    evaluation = Evaluation(model_warehouse(spark, source), systems=EXTENDED_SYSTEMS)
    return compare_system_pairs(evaluation.per_user, evaluation.k)
