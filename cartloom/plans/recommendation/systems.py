"""Recommender definitions, each combining a user's candidate lists into one ranked list."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.functions import lists
from cartloom.functions.numbers import sum_columns
from cartloom.plans.recommendation.components import RecommenderComponents
from cartloom.plans.recommendation.history import MODEL_COLUMNS, USER, PurchaseHistory
from cartloom.plans.warehouse.model import open_warehouse

EQUAL_WEIGHTS = (1 / 3, 1 / 3, 1 / 3)
HYBRID_PARTS = ("segment_rules", "item_cf", "content")
LIFETIME_HYBRID_PARTS = ("lifetime_rules", *HYBRID_PARTS)


@dataclass(frozen=True)
class Recommender:
    """A recommender's required components (besides ``popular``) and its top-k list builder."""

    name: str
    components: tuple[str, ...]
    combine: Callable[[int], Column]

    def items(self, k: int) -> Column:
        """Return the product IDs of a user's top ``k`` recommendations."""
        return self.combine(k)["item"]


def with_popular_fallback(component: str) -> Column:
    """Return a component's candidate list, falling back to best sellers if it is empty."""
    entries = F.col(component)
    return F.when(F.size(entries) > 0, entries).otherwise(
        lists.clear_scores(F.col("popular"))
    )


def hybrid_rankings() -> list[Column]:
    """Return the item arrays fused by the hybrid, in tie-breaking order."""
    rule_ranking, *similarity_rankings = (F.col(name)["item"] for name in HYBRID_PARTS)
    popular = F.col("popular")["item"]
    return [
        rule_ranking,
        *(
            F.when(F.size(ranking) > 0, ranking).otherwise(popular)
            for ranking in similarity_rankings
        ),
    ]


def _lifetime_rankings() -> list[Column]:
    return [F.col(name)["item"] for name in LIFETIME_HYBRID_PARTS]


def _backfilled_recommender(name: str, component: str) -> Recommender:
    return Recommender(
        name,
        (component,),
        lambda k: lists.pad_with_fallback(F.col(component), F.col("popular"), k),
    )


def _category_popular(k: int) -> Column:
    return F.when(F.isnull("top_group_id"), F.col("popular")).otherwise(
        F.col("group_popular")
    )


def _hybrid(k: int) -> Column:
    return lists.pad_with_fallback(
        lists.reciprocal_rank_fusion(hybrid_rankings(), k), F.col("popular"), k
    )


def _lifetime_hybrid(k: int) -> Column:
    return lists.pad_with_fallback(
        lists.reciprocal_rank_fusion(_lifetime_rankings(), k), F.col("popular"), k
    )


def build_weighted_hybrid(weights: Sequence[float] = EQUAL_WEIGHTS) -> Recommender:
    """Build a weighted blend of segment rule, collaborative filtering and content scores."""

    def combine(k: int) -> Column:
        blended = lists.weighted_blend(
            [F.col(name) for name in HYBRID_PARTS], weights, k
        )
        return lists.pad_with_fallback(blended, F.col("popular"), k)

    return Recommender("Weighted-Blend", HYBRID_PARTS, combine)


MOST_POPULAR = Recommender("Most-Popular", (), lambda k: F.col("popular"))
CATEGORY_POPULAR = Recommender(
    "Category-Popular", ("group_popular",), _category_popular
)
# Apriori and FP-Growth produce the same rules, so they share one rule table.
APRIORI = _backfilled_recommender("Apriori-only", "general_rules")
FP_GROWTH = _backfilled_recommender("FP-Growth-only", "general_rules")
ITEM_CF = Recommender(
    "CF-only", ("item_cf",), lambda k: with_popular_fallback("item_cf")
)
CONTENT = Recommender(
    "Content-Based", ("content",), lambda k: with_popular_fallback("content")
)
LIFETIME_RULES = _backfilled_recommender("Lifetime-ARM", "lifetime_rules")
HYBRID = Recommender("Hybrid (RRF)", HYBRID_PARTS, _hybrid)
LIFETIME_HYBRID = Recommender(
    "Hybrid (Lifetime)", LIFETIME_HYBRID_PARTS, _lifetime_hybrid
)

STANDARD_SYSTEMS = (MOST_POPULAR, CATEGORY_POPULAR, APRIORI, FP_GROWTH, ITEM_CF, HYBRID)
EXTENDED_SYSTEMS = (*STANDARD_SYSTEMS, CONTENT, LIFETIME_RULES, build_weighted_hybrid())
ALL_SYSTEMS = (*EXTENDED_SYSTEMS, LIFETIME_HYBRID)


def recommendations(
    components: RecommenderComponents, recommender: Recommender, *columns: Column | str
) -> DataFrame:
    """Return one row per user and ``rank`` with its ``product_id`` and any extra ``columns``.

    Extra columns may reference the component lists and the entry's ``score``, which is null for
    fallback items.
    """
    candidates = components.lineup(*recommender.components)
    return explode_recommendations(
        candidates, recommender.combine(components.k), *columns
    )


def explode_recommendations(
    candidates: DataFrame, entries: Column, *columns: Column | str
) -> DataFrame:
    """Explode the ``entries`` array into ranked rows for each ``user`` in ``candidates``."""
    # A non-outer explode would add a filter for empty arrays, evaluating each list two more times.
    exploded = candidates.withColumn("listed", entries).select(
        "*", F.posexplode_outer("listed").alias("place", "entry")
    )
    ranked = exploded.where("place IS NOT NULL").withColumns(
        {
            USER: F.col("user"),
            "rank": F.col("place") + 1,
            "product_id": F.col("entry.item"),
            "score": F.col("entry.score"),
        }
    )
    return ranked.select(USER, "rank", "product_id", *columns)


def count_lists(rankings: Sequence[Column]) -> Column:
    """Return ``n_lists``, the number of rankings that contain the row's ``product_id``."""
    membership_flags = (
        F.array_contains(ranking, F.col("product_id")) for ranking in rankings
    )
    return sum_columns(flag.cast("int") for flag in membership_flags).alias("n_lists")


def _build_components(spark: SparkSession, source: str) -> RecommenderComponents:
    return RecommenderComponents(PurchaseHistory(open_warehouse(spark, source)))


def _build_hybrid_components(spark: SparkSession, source: str) -> RecommenderComponents:
    """Build components with the facts computed once and shared by purchases, rules and prices."""
    return RecommenderComponents(
        PurchaseHistory(open_warehouse(spark, source).pinned(*MODEL_COLUMNS))
    )


def _source() -> Column:
    return F.when(F.isnull("score"), "popular").otherwise("rule").alias("source")


def _fallback() -> Column:
    return F.isnull("score").alias("fallback")


def rec_most_popular(spark: SparkSession, source: str) -> DataFrame:
    """Recommend the top ten best sellers that each user has not purchased."""
    units = F.col("score").cast("bigint").alias("n_units")
    return recommendations(_build_components(spark, source), MOST_POPULAR, units)


def rec_category_popular(spark: SparkSession, source: str) -> DataFrame:
    """Recommend the best sellers in each user's top category group, without padding."""
    return recommendations(
        _build_components(spark, source), CATEGORY_POPULAR, "top_group_id"
    )


def rec_item_cf(spark: SparkSession, source: str) -> DataFrame:
    """Recommend products similar to a user's purchases using item-based collaborative filtering."""
    return recommendations(
        _build_components(spark, source), ITEM_CF, "score", _fallback()
    )


def rec_content(spark: SparkSession, source: str) -> DataFrame:
    """Recommend products that share a category group or price bucket with a user's purchases."""
    return recommendations(
        _build_components(spark, source), CONTENT, "score", _fallback()
    )


def rec_rules(spark: SparkSession, source: str) -> DataFrame:
    """Apply product rules to each user's last purchase, padding with best sellers."""
    return recommendations(_build_components(spark, source), APRIORI, _source())


def rec_lifetime_rules(spark: SparkSession, source: str) -> DataFrame:
    """Apply lifetime-basket rules to each user's last purchase, padding with best sellers."""
    return recommendations(_build_components(spark, source), LIFETIME_RULES, _source())


def rec_segment_rules(spark: SparkSession, source: str) -> DataFrame:
    """Apply the rules of each user's segment to their last purchase, with no fallback."""
    components = _build_components(spark, source)
    candidates = components.segment_rules.join(components.segmented_users(), "user")
    return explode_recommendations(
        candidates, F.col("entries"), "segment", F.col("score").alias("lift")
    )


def rec_hybrid(spark: SparkSession, source: str) -> DataFrame:
    """Combine segment rules, collaborative filtering and content using reciprocal rank fusion."""
    n_lists = count_lists(hybrid_rankings())
    return recommendations(
        _build_hybrid_components(spark, source), HYBRID, "score", n_lists
    )


def rec_hybrid_lifetime(spark: SparkSession, source: str) -> DataFrame:
    """Combine lifetime rules and the three hybrid components using reciprocal rank fusion.

    Best sellers are excluded from the fusion. They only pad short lists and have a null score.
    """
    n_lists = count_lists(_lifetime_rankings())
    return recommendations(
        _build_hybrid_components(spark, source), LIFETIME_HYBRID, "score", n_lists
    )


def rec_weighted_blend(
    spark: SparkSession, source: str, weights: Sequence[float] = EQUAL_WEIGHTS
) -> DataFrame:
    """Blend the three hybrid components by weighted scores instead of ranks."""
    return recommendations(
        _build_hybrid_components(spark, source), build_weighted_hybrid(weights), "score"
    )
