"""Calendar effects on basket composition, and association rules per calendar condition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartloom.concurrency import locked_cached_property
from cartloom.operators.hypothesis import SIGNIFICANCE_LEVEL, chi_square_independence
from cartloom.operators.rules import CORE_MEASURES, RULE_KEY, rule_sort_order
from cartloom.operators.vocabulary import CooccurrenceMatrix
from cartloom.plans.mining.miner import Miner
from cartloom.sources.scratch import materialize

HOLIDAY = "holiday"
NON_HOLIDAY = "non_holiday"
SEASONAL = "seasonal"
TOP_RULES = 10


class HolidayStudy:
    """Compares holiday and non-holiday category baskets."""

    def __init__(self, miner: Miner) -> None:
        self._miner = miner
        self._by_holiday = F.when(F.col("is_holiday"), HOLIDAY).otherwise(NON_HOLIDAY)

    @locked_cached_property
    def _counts(self) -> CooccurrenceMatrix:
        return CooccurrenceMatrix.of_arrays(
            self._miner.category_baskets(self._by_holiday)
        )

    def mix(self) -> DataFrame:
        """Return each category group's basket count and share of all counts, by holiday status."""
        share = F.col("n") / F.sum("n").over(Window.partitionBy("scope"))
        return self._counts.items().select(
            (F.col("scope") == HOLIDAY).alias("is_holiday"),
            F.col("item").alias("category_group"),
            F.col("n").alias("n_baskets"),
            share.alias("proportion"),
        )

    @locked_cached_property
    def _side_sizes(self) -> dict[str, int]:
        return {HOLIDAY: 0, NON_HOLIDAY: 0} | dict(self._counts.totals().collect())

    @property
    def _has_enough_holidays(self) -> bool:
        return self._side_sizes[HOLIDAY] >= self._miner.settings.min_holiday_baskets

    @locked_cached_property
    def gate(self) -> DataFrame:
        """One row with both sample sizes, the chi-square test of the mix, and the ``decision``."""
        chi_square = chi_square_independence(self._counts.items(), "scope", "item", "n")
        use_holidays = F.lit(self._has_enough_holidays) & (
            F.col("p_value") < SIGNIFICANCE_LEVEL
        )
        return materialize(
            chi_square.select(
                F.lit(self._side_sizes[HOLIDAY])
                .cast("bigint")
                .alias("holiday_baskets"),
                F.lit(self._side_sizes[NON_HOLIDAY])
                .cast("bigint")
                .alias("nonholiday_baskets"),
                "*",
                F.when(use_holidays, HOLIDAY).otherwise(SEASONAL).alias("decision"),
            )
        )

    def conditional_rules(self) -> DataFrame:
        """Mine category rules by holiday status if :attr:`gate` selects it, otherwise by season."""
        use_holidays = (
            self._has_enough_holidays and self.gate.first().decision == HOLIDAY
        )
        return self._miner.category_rules(
            self._by_holiday if use_holidays else F.col("season")
        )


def holiday_category_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the distribution of category groups bought on holidays and non-holidays."""
    return HolidayStudy(Miner.at(spark, source)).mix()


def holiday_gate(spark: SparkSession, source: str) -> DataFrame:
    """Test whether holidays change the category mix, and choose holiday or seasonal mining."""
    return HolidayStudy(Miner.at(spark, source)).gate


def conditional_category_rules(spark: SparkSession, source: str) -> DataFrame:
    """Mine category rules by holiday status, or by season if the holiday signal is too weak."""
    rules = HolidayStudy(Miner.at(spark, source)).conditional_rules()
    return rules.select(
        F.col("scope").alias("condition"), *RULE_KEY, "n_baskets", *CORE_MEASURES
    )


def rules_across_conditions(
    spark: SparkSession, source: str, top_n: int = TOP_RULES
) -> DataFrame:
    """Compare the top category rules of the fourth quarter with those of the rest of the year."""
    period = F.when(F.col("quarter") == 4, "q4").otherwise("rest")
    rules = Miner.at(spark, source).category_rules(period)
    rank_window = Window.partitionBy("scope").orderBy(*rule_sort_order())
    ranked = rules.withColumn("rank", F.row_number().over(rank_window))
    pivoted = ranked.groupBy(*RULE_KEY).agg(
        *(
            F.max(F.when(F.col("scope") == scope, F.col(name))).alias(f"{scope}_{name}")
            for scope in ("q4", "rest")
            for name in ("rank", "lift")
        )
    )
    return pivoted.where(F.least("q4_rank", "rest_rank") <= top_n)
