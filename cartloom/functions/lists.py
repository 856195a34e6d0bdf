"""Rank fusion for a user's short ranked lists, computed within a row to avoid a shuffle.

Each list is an ``array<struct<item, score>>`` in rank order. Fallback entries have a null score.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartloom.functions.binding import let
from cartloom.functions.numbers import sum_columns, fraction_key, rounded_sort_key

# The damping constant of reciprocal rank fusion (Cormack, Clarke and Buettcher, 2009).
RRF_OFFSET = 60
# Short lists have a common denominator within this limit, so their terms can be summed as integers.
_MAX_RRF_DENOMINATOR = 2**60


def make_entry(item: Column, score: Column) -> Column:
    """Build an ``(item, score)`` struct for a ranked list."""
    return F.struct(item.alias("item"), score.cast("double").alias("score"))


def clear_scores(entries: Column) -> Column:
    """Set the score of every entry to null."""
    return F.transform(entries, lambda entry: make_entry(entry["item"], F.lit(None)))


def pad_with_fallback(entries: Column, fallback: Column, k: int) -> Column:
    """Return up to ``k`` entries, padding with ``fallback`` items not already in ``entries``."""

    def pad(primary: Column) -> Column:
        padding = F.filter(
            fallback, lambda x: ~F.array_contains(primary["item"], x["item"])
        )
        return F.when(
            F.size(primary) < k, F.concat(primary, clear_scores(padding))
        ).otherwise(primary)

    return F.slice(let(entries, pad), 1, k)


def reciprocal_rank_fusion(
    rankings: Sequence[Column], k: int, offset: int = RRF_OFFSET
) -> Column:
    """Fuse arrays of up to ``k`` items into a list scored by the sum of 1 / (``offset`` + rank).

    Sums are compared as exact fractions, and ties are broken by first occurrence.
    """
    divisors = range(offset + 1, offset + k + 1)
    lcm = math.lcm(*divisors)

    def negated_integer_sum(ranks: list[Column]) -> Column:
        numerators = F.expr(
            f"array(0L, {', '.join(str(lcm // divisor) for divisor in divisors)})"
        )
        return -sum_columns(numerators[rank] for rank in ranks)

    def negated_fraction_sum(ranks: list[Column]) -> Column:
        def subtract_term(acc: Column, rank: Column) -> Column:
            divisor = offset + rank
            updated = F.array(acc[0] * divisor - acc[1], acc[1] * divisor)
            return F.when(rank > 0, updated).otherwise(acc)

        def finalize(acc: Column) -> Column:
            return F.struct(
                fraction_key(acc[0], acc[1]), (acc[0] / acc[1]).alias("value")
            )

        return F.aggregate(
            F.array(*ranks), F.expr("array(0L, 1L)"), subtract_term, finalize
        )

    use_lcm = lcm <= _MAX_RRF_DENOMINATOR
    negated_sum = negated_integer_sum if use_lcm else negated_fraction_sum

    def rank_items(arrays: Column) -> Column:
        def with_sort_key(item: Column, position: Column) -> Column:
            ranks = [F.array_position(arrays[i], item) for i in range(len(rankings))]
            return F.struct(
                negated_sum(ranks).alias("negated"), position, item.alias("item")
            )

        return F.sort_array(
            F.transform(F.array_distinct(F.flatten(arrays)), with_sort_key)
        )

    def to_entry(x: Column) -> Column:
        return make_entry(
            x["item"], -(x["negated"] / lcm if use_lcm else x["negated"]["value"])
        )

    return F.transform(F.slice(let(F.array(*rankings), rank_items), 1, k), to_entry)


def weighted_blend(lists: Sequence[Column], weights: Sequence[float], k: int) -> Column:
    """Return the top ``k`` items by weighted score sum, normalizing each list by its top score."""

    def rank_items(arrays: Column) -> Column:
        def weighted_score(item: Column, i: int) -> Column:
            position = F.array_position(arrays[i], item).cast("int") - 1
            normalized = (
                F.get(lists[i], position)["score"] / F.get(lists[i], 0)["score"]
            )
            return weights[i] * F.coalesce(normalized, F.lit(0.0))

        def score_item(item: Column) -> Column:
            return make_entry(
                item, sum_columns(weighted_score(item, i) for i in range(len(lists)))
            )

        def with_sort_key(entry: Column) -> Column:
            return F.struct(-rounded_sort_key(entry["score"]), entry.alias("entry"))

        blended = F.transform(F.array_distinct(F.flatten(arrays)), score_item)
        return F.sort_array(F.transform(blended, with_sort_key))

    return F.slice(
        let(F.array(*(entries["item"] for entries in lists)), rank_items), 1, k
    )["entry"]
