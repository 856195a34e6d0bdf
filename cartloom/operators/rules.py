"""Association rules from pair counts: measures, ranking and threshold sweeps.

Each rule retains its basket counts (``n_antecedent``, ``n_consequent``, ``n_both``, ``n_baskets``)
so that filtering and ranking can compare exact fractions.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.numbers import (
    TIE_DECIMALS,
    decimal_literal,
    fraction_key,
    ratio_or_zero,
    reaches_share,
)
from cartloom.operators.cooccurrence import both_directions

RULE_KEY = ["antecedent", "consequent"]
CORE_MEASURES = ["support", "confidence", "lift"]


class ThresholdTrial(NamedTuple):
    """Mining results for one combination of support and confidence thresholds."""

    min_support: Decimal
    min_confidence: Decimal
    frequent_itemsets: int = 0
    n_rules: int = 0
    average_lift: float = 0.0


def has_support(min_support: float | Decimal, min_baskets: int = 1) -> Column:
    """Return a predicate for pairs that meet both the minimum support and minimum basket count."""
    n_both = F.col("n_both")
    return reaches_share(n_both, F.col("n_baskets"), min_support) & (
        n_both >= min_baskets
    )


def filter_by_support(
    pairs: DataFrame, min_support: float | Decimal, min_baskets: int = 1
) -> DataFrame:
    """Filter pair counts to those that satisfy :func:`has_support`."""
    return pairs.where(has_support(min_support, min_baskets))


def pair_rules(pairs: DataFrame, min_confidence: float | Decimal) -> DataFrame:
    """Generate rules in both directions from pair counts and filter by ``min_confidence``."""
    column_mapping = {
        "antecedent": "item_a",
        "consequent": "item_b",
        "n_antecedent": "n_a",
        "n_consequent": "n_b",
    }
    n_both = F.col("n_both")
    n_baskets = F.col("n_baskets")
    confidence = n_both / F.col("n_antecedent")
    return (
        pairs.where("item_a != item_b")
        .select("scope", F.inline(both_directions(column_mapping)), n_both, n_baskets)
        .where(reaches_share(n_both, F.col("n_antecedent"), min_confidence))
        .withColumns(
            {
                "support": n_both / n_baskets,
                "confidence": confidence,
                "lift": confidence / (F.col("n_consequent") / n_baskets),
            }
        )
    )


def all_measures() -> list[Column]:
    """Return ``select`` expressions for the antecedent, consequent and all interest measures."""
    p_a = F.col("n_antecedent") / F.col("n_baskets")
    p_b = F.col("n_consequent") / F.col("n_baskets")
    p_ab = F.col("support")
    confidence = F.col("confidence")
    leverage = p_ab - p_a * p_b
    return [
        *map(F.col, RULE_KEY),
        p_a.alias("antecedent_support"),
        p_b.alias("consequent_support"),
        *map(F.col, CORE_MEASURES),
        F.lit(1.0).alias("representativity"),
        leverage.alias("leverage"),
        F.try_divide(1 - p_b, 1 - confidence).alias("conviction"),
        ratio_or_zero(leverage, F.greatest(p_ab * (1 - p_a), p_a * (p_b - p_ab))).alias(
            "zhangs_metric"
        ),
        (p_ab / (p_a + p_b - p_ab)).alias("jaccard"),
        ratio_or_zero(confidence - p_b, 1 - p_b).alias("certainty"),
        ((confidence + p_ab / p_b) / 2).alias("kulczynski"),
    ]


def rank_consequents(rules: DataFrame) -> DataFrame:
    """Add each rule's ``rank`` within its antecedent, ordered by lift and then confidence.

    An antecedent's confidences sum to less than the mean size of the baskets containing it, so the
    confidence threshold keeps the window partitions small.
    """
    lift_key = fraction_key(F.col("n_both"), F.col("n_consequent"))
    window = Window.partitionBy("scope", "antecedent").orderBy(
        lift_key.desc(), F.desc("n_both"), "consequent"
    )
    return rules.withColumn("rank", F.row_number().over(window))


def rule_sort_order() -> list[Column]:
    """Return the sort keys for rules within a scope: lift, confidence, antecedent, consequent."""
    n_both = F.col("n_both")
    n_antecedent = F.col("n_antecedent")
    lift_denominator = n_antecedent.cast("decimal(13,0)") * F.col("n_consequent").cast(
        "decimal(13,0)"
    )
    return [
        fraction_key(n_both, lift_denominator, denominator_digits=26).desc(),
        fraction_key(n_both, n_antecedent).desc(),
        *map(F.col, RULE_KEY),
    ]


def threshold_sweep(
    rules: DataFrame, supports: Sequence[float], confidences: Sequence[float]
) -> DataFrame:
    """Compute ``n_rules`` and ``average_lift`` per (``min_support``, ``min_confidence``) pair.

    ``rules`` must have been mined at the lowest thresholds. Each rule is counted for every
    combination it satisfies.
    """

    def with_threshold_grid(df: DataFrame) -> DataFrame:
        return df.withColumn("min_support", explode_thresholds(supports)).withColumn(
            "min_confidence", explode_thresholds(confidences)
        )

    n_both = F.col("n_both")
    qualifying_rules = with_threshold_grid(rules).where(
        reaches_share(n_both, F.col("n_baskets"), F.col("min_support"))
        & reaches_share(n_both, F.col("n_antecedent"), F.col("min_confidence"))
    )
    grid = with_threshold_grid(rules.sparkSession.range(0, 1, numPartitions=1))
    return (
        qualifying_rules.unionByName(grid, allowMissingColumns=True)
        .groupBy("min_support", "min_confidence")
        .agg(
            F.count("lift").alias("n_rules"),
            F.coalesce(F.avg("lift"), F.lit(0.0)).alias("average_lift"),
        )
    )


def threshold_trials(
    itemsets: DataFrame, supports: Sequence[float], confidences: Sequence[float]
) -> list[ThresholdTrial]:
    """Evaluate each threshold combination using the items and pairs mined at the lowest support."""
    n_both = F.col("n_both")
    confidence_checks = (
        reaches_share(n_both, F.col(name), F.col("min_confidence"))
        for name in ("n_a", "n_b")
    )
    n_rules = F.when(
        F.expr("item_a != item_b"),
        sum(check.cast("int") for check in confidence_checks),
    )
    lift = n_both / F.col("n_a") * F.col("n_baskets") / F.col("n_b")
    summary = (
        itemsets.withColumn("min_support", explode_thresholds(supports))
        .where(reaches_share(n_both, F.col("n_baskets"), F.col("min_support")))
        .withColumn("min_confidence", explode_thresholds(confidences))
        .groupBy("min_support", "min_confidence")
        .agg(
            F.count("*"),
            F.zeroifnull(F.sum(n_rules)),
            ratio_or_zero(F.sum(n_rules * lift), F.sum(n_rules)),
        )
    )
    results = {row[:2]: row for row in summary.collect()}
    grid = product(
        *([Decimal(str(value)) for value in axis] for axis in (supports, confidences))
    )
    return [ThresholdTrial(*results.get(thresholds, thresholds)) for thresholds in grid]


def best_trial(
    trials: Sequence[ThresholdTrial], max_useful_rules: int
) -> ThresholdTrial:
    """Return the trial with the most rules, preferring those with 1 to ``max_useful_rules`` rules.

    Ties are broken by higher mean lift, then higher support, then lower confidence.
    """
    return max(
        trials,
        key=lambda trial: (
            1 <= trial.n_rules <= max_useful_rules,
            trial.n_rules,
            round(trial.average_lift, TIE_DECIMALS),
            trial.min_support,
            -trial.min_confidence,
        ),
    )


def explode_thresholds(thresholds: Sequence[float]) -> Column:
    """Explode ``thresholds`` into one row each, cast to the type from :func:`threshold_type`."""
    dtype = threshold_type(thresholds)
    return F.explode(
        F.array(*(decimal_literal(threshold).cast(dtype) for threshold in thresholds))
    )


def threshold_type(thresholds: Sequence[float]) -> str:
    """Return a decimal type with enough scale for all ``thresholds``, which must be in [0, 1]."""
    scale = max(
        -Decimal(str(threshold)).as_tuple().exponent for threshold in thresholds
    )
    return f"decimal({scale + 1},{scale})"
