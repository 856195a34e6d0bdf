"""Exact counts of the baskets that two items share, with no self-join on the basket key.

Work is split by basket width, and no basket is ever skipped or shortened:

* An ordinary basket is one short array. Its pairs are counted inside the task that holds it, and
  only partial counts are shuffled.
* The widest baskets, the *giants*, are not expanded. Each is one bit of a mask that its items
  carry, and a pair's count gains the bits that its two masks share. Pairs that meet only in giants
  are worked out per class of alike items, inside the tasks. Where giants overlap, nearly every item
  is a class of its own and that work is quadratic, but only the pairs of the result are shuffled.
* Wide baskets beyond the width of the mask are cut into tiles that are spread over the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cartloom.functions.numbers import (
    TIE_DECIMALS,
    TIE_TOLERANCE,
    sum_columns,
    cosine_from_counts,
    rounded_sort_key,
)
from cartloom.kernels.arrays import as_matrix
from cartloom.kernels.masks import top_k_similar
from cartloom.operators.baskets import BASKET_KEY, ITEM_KEY, Baskets, to_basket_items
from cartloom.operators.frames import group_by_block, repartition_across_cluster
from cartloom.operators.ranking import (
    top_n_per_large_group,
    global_top_n,
    top_n_per_group,
)
from cartloom.operators.sieve import apply_bloom_filter
from cartloom.operators.skew import fan_out
from cartloom.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
)

# A mask is an array with one 64-bit word for every 64 giants.
MAX_GIANTS = 1024
# One task compares about this many classes of items with about this many candidates.
CLASSES_PER_BLOCK = 4000
CANDIDATES_PER_BLOCK = 1_000_000
# The heaviest pairs are first looked for among this many items, to get a bar that prunes the rest.
SEED_ITEMS = 64


@dataclass(frozen=True)
class Overlap:
    """The basket counts that describe a pair: of both items, of each, and of their whole scope."""

    n_both: Column
    n_a: Column
    n_b: Column
    n_baskets: Column


PairPredicate = Callable[[Overlap], Column]
"""A symmetric test that stays true when ``n_both`` rises or an item's own count falls."""


def count_pairs(baskets: Baskets, keep: PairPredicate) -> DataFrame:
    """The pairs that share a basket and pass ``keep``.

    Returns ``scope``, ``item_a`` < ``item_b``, ``n_a``, ``n_b``, ``n_both`` and ``n_baskets``.
    Items that would fail even with a perfect partner are dropped before any pair is formed.
    """
    totals, n = baskets.census.totals, F.col("n")
    viable = baskets.items.join(totals, "scope").where(
        keep(Overlap(n, n, n, F.col("n_baskets")))
    )
    counter = _PairCounter(baskets, materialize(viable))
    pairs = counter.count().join(totals, "scope").where(keep(_overlap_columns()))
    in_giants = (
        _filter_giant_basket_pairs(counter, keep) if counter.has_giants else None
    )
    if in_giants is None:
        return pairs
    pairs = materialize(pairs)
    only_in_giants = in_giants.join(pairs, ["scope", "item_a", "item_b"], "left_anti")
    return pairs.union(only_in_giants.select(*pairs.columns))


def cosine_neighbors(
    baskets: Baskets, k: int, wanted: DataFrame | None = None
) -> DataFrame:
    """Each item's ``k`` most similar items by the cosine of their sets of baskets.

    Returns ``scope``, ``item``, ``neighbor``, ``n_both``, ``similarity`` and ``rank``; ties go to
    the smaller neighbour. Giants with w items in all shuffle about w * k rows for every million
    of those items, not w * w. Given the ``wanted`` items, most others get no list of their own.
    """
    counter = _PairCounter(baskets, materialize(baskets.items))
    similarity = _similarity().alias("similarity")
    sides = F.inline(both_directions({"item": "item_a", "neighbor": "item_b"}))
    offers = counter.count().select("scope", sides, "n_both", similarity)
    order = [rounded_sort_key(F.col("similarity")).desc(), "neighbor"]
    if counter.has_giants:
        # A neighbour that shares other baskets too comes twice; the higher count is right.
        by_giants = _top_giant_basket_pairs(counter, k).where("item_a != item_b")
        offers = offers.union(
            by_giants.select("scope", "item_a", "item_b", "n_both", similarity)
        )
        offers = (
            top_n_per_group(offers, ITEM_KEY, order, 2 * k)
            .groupBy(*ITEM_KEY, "neighbor")
            .agg(
                F.max("n_both").alias("n_both"), F.max("similarity").alias("similarity")
            )
        )
    if wanted is not None:
        offers = apply_bloom_filter(offers, "item", wanted)
    return top_n_per_group(offers, ITEM_KEY, order, k)


def top_weighted_pairs(lines: DataFrame, basket: str, item: str, k: int) -> DataFrame:
    """The ``k`` item pairs with most pairs of lines in a basket, so that repeats multiply.

    Returns ``rank``, ``item_a`` < ``item_b`` and ``weight``. No pair outweighs what one of its
    items would reach if its partner were always the most repeated other item of the basket. The
    k-th weight among the items with the highest such ceiling is a bar that nearly all other items
    fail, so that few pairs are ever formed.
    """
    units = materialize(
        to_basket_items(lines, basket, item).groupBy(*BASKET_KEY, "item").count()
    )
    ceilings = materialize(_pair_weight_upper_bounds(units))

    def top_among(items: DataFrame, n_items: int) -> DataFrame:
        chosen = Baskets(units.join(items, "item", "left_semi"), n_items=n_items)
        entries = chosen.members.select(
            *BASKET_KEY, F.struct("item", "count").alias("entry")
        )
        weights = (
            _expand_pairs(entries, chosen.wide_baskets(), chosen.wide)
            .groupBy(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b"))
            .agg(F.sum(F.col("a.count") * F.col("b.count")).alias("weight"))
        )
        return global_top_n(weights, [-F.col("weight"), "item_a", "item_b"], k)

    seeds = ceilings.orderBy(F.desc("ceiling"), "item").limit(SEED_ITEMS)
    kth_weight = F.max(F.when(F.col("rank") == k, F.col("weight")))
    among_seeds, found = materialize_measured(
        top_among(seeds, SEED_ITEMS), bar=kth_weight
    )
    over_the_bar = F.col("ceiling") >= (found["bar"] or 1)
    contenders, n_contenders = materialize_counted(ceilings.where(over_the_bar))
    return (
        among_seeds
        if n_contenders <= SEED_ITEMS
        else top_among(contenders, n_contenders)
    )


def generate_basket_pairs(members: DataFrame) -> DataFrame:
    """``scope`` and ``a`` < ``b`` for every two distinct ``members`` of a basket, however wide.

    Each side is a struct of the ``item`` and any further columns. Filter or aggregate at once.
    """
    baskets = Baskets(members)
    entry = F.struct("item", *members.drop(*BASKET_KEY, "item").columns).alias("entry")
    return _expand_pairs(
        members.select(*BASKET_KEY, entry), baskets.wide_baskets(), baskets.wide
    )


def explode_pairs(frame: DataFrame, column: str) -> DataFrame:
    """One row per two entries ``a`` before ``b`` of a short array, in place of the array."""
    others = [name for name in frame.columns if name != column]
    firsts = frame.select("*", F.posexplode(column).alias("_place", "a"))
    later = F.slice(column, F.col("_place") + 2, F.size(column))
    return firsts.select(*others, "a", F.explode(later).alias("b"))


def both_directions(columns: dict[str, str]) -> Column:
    """Two structs of ``columns`` (new name to old): as given, and with ``_a``, ``_b`` swapped."""
    swap = {"a": "b", "b": "a"}
    return F.array(
        F.struct(*(F.col(old).alias(new) for new, old in columns.items())),
        F.struct(
            *(
                F.col(old[:-1] + swap[old[-1]]).alias(new)
                for new, old in columns.items()
            )
        ),
    )


class _PairCounter:
    """Counts the pairs among ``items``, whose ``mask`` tells which giants hold them."""

    def __init__(self, baskets: Baskets, items: DataFrame) -> None:
        census = baskets.census
        self.baskets = baskets
        self.has_giants = census.n_wide > 0
        self._tiled = census.wide if census.n_wide > MAX_GIANTS else None
        self.mask_words = math.ceil(min(census.n_wide, MAX_GIANTS) / 64)
        self.items = items.withColumn("mask", F.lit(None))
        self._members = baskets.members_of(self.items)
        if self.has_giants:
            widest = global_top_n(
                census.wide, [-F.col("size"), *BASKET_KEY], MAX_GIANTS
            )
            giants = materialize(widest.selectExpr(*BASKET_KEY, "rank - 1 AS bit"))
            words = (
                F.expr(f"bit_or(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0))")
                for word in range(self.mask_words)
            )
            held = baskets.members.join(giants, BASKET_KEY)
            masks = held.groupBy(*ITEM_KEY).agg(F.array(*words).alias("mask"))
            self.items = materialize(items.join(masks, ITEM_KEY, "left"))
            self._members = baskets.members_of(self.items).join(
                giants, BASKET_KEY, "left_anti"
            )

    def shared_giants(self, first: str, second: str) -> Column:
        """The number of bits that two mask columns share; a null mask has none."""
        words = (
            f"bit_count({first}[{word}] & {second}[{word}])"
            for word in range(self.mask_words)
        )
        return F.zeroifnull(sum_columns([F.lit(0), *map(F.expr, words)])).cast("bigint")

    def count(self) -> DataFrame:
        """The whole count, giants included, of every pair that meets outside the giants."""
        entries = self._members.select(
            *BASKET_KEY, F.struct("item", "n", "mask").alias("entry")
        )
        met = _expand_pairs(entries, self._tiled, self.baskets.wide)
        in_giants = self.shared_giants("a.mask", "b.mask")
        sides = [
            F.col(side)[part].alias(f"{part}_{side}")
            for part in ("item", "n")
            for side in "ab"
        ]
        return met.groupBy("scope", *sides).agg(
            (F.count("*") + F.max(in_giants)).alias("n_both")
        )


def _filter_giant_basket_pairs(
    counter: _PairCounter, keep: PairPredicate
) -> DataFrame | None:
    """The pairs that pass ``keep`` on their shared giants alone; None if no item can."""
    in_giants = counter.shared_giants("mask", "mask")
    best_case = Overlap(in_giants, F.col("n"), in_giants, F.col("n_baskets"))
    hopeful = F.when(in_giants > 0, keep(best_case))
    items, n_items = materialize_counted(counter.items.where(hopeful))
    if not n_items:
        return None
    kind = F.struct("mask", "n").alias("item")
    classes = materialize(
        items.select("scope", F.lit(0).alias("basket"), kind).distinct()
    )
    members = items.select("scope", "mask", "n", "item")
    different = generate_basket_pairs(classes).selectExpr(
        "scope", "a.item AS item_a", "b.item AS item_b"
    )
    passing = (
        different.select(
            "scope", F.inline(both_directions({"a": "item_a", "b": "item_b"}))
        )
        .union(classes.select("scope", "item", "item"))
        .select("scope", "a.*", "b.*")
        .toDF("scope", "mask_a", "n_a", "mask_b", "n_b")
        .withColumn("n_both", counter.shared_giants("mask_a", "mask_b"))
        .where("n_both > 0")
        .join(counter.baskets.census.totals, "scope")
        .where(keep(_overlap_columns()))
    )
    firsts = materialize(
        passing.join(_suffix_columns(members, "a"), ["scope", "mask_a", "n_a"])
    )
    pairs = fan_out(firsts, _suffix_columns(members, "b"), ["scope", "mask_b", "n_b"])
    return pairs.where("item_a < item_b")


def _top_giant_basket_pairs(counter: _PairCounter, k: int) -> DataFrame:
    """Per item, the ``k`` + 1 items most similar by their shared giants alone, itself included.

    Any other item that it meets only in giants ranks behind all of these, because further shared
    baskets can only raise their similarity. Items with equal mask and count have the same list.
    """
    items = counter.items.dropna(subset="mask")

    # Within a mask the rarest items are the most similar to anything. Slightly commoner ones stay
    # as well, if their similarity to a very common item could come close enough to tie.
    by_rarity = Window.partitionBy("scope", "mask").orderBy("n", "item")
    behind = 1 / F.sqrt(F.nth_value("n", k + 1).over(by_rarity)) - 1 / F.sqrt("n")
    tie_reach = TIE_TOLERANCE * math.sqrt(counter.baskets.census.n_baskets)
    leaders = (
        top_n_per_large_group(items, ["scope", "mask", "n"], ["item"], k + 1)
        .withColumn("behind", F.coalesce(behind, F.lit(0.0)))
        .where(F.col("behind") <= tie_reach)
        .select(*items.columns)
    )
    classes = _suffix_columns(items.select("scope", "mask", "n").distinct(), "a")
    lists = _top_k_candidates(
        classes, _suffix_columns(leaders, "b"), counter.mask_words, k + 1
    )
    lists = lists.withColumn("n_both", counter.shared_giants("mask_a", "mask_b")).drop(
        "mask_b"
    )
    return fan_out(_suffix_columns(items, "a"), lists, classes.columns)


def _top_k_candidates(
    classes: DataFrame, candidates: DataFrame, words: int, k: int
) -> DataFrame:
    """Each class beside its ``k`` best of every block of candidates, chosen inside the tasks."""
    classes, n_classes = materialize_counted(classes)
    candidates, n_candidates = materialize_counted(candidates)
    n_rows = math.ceil(n_classes / CLASSES_PER_BLOCK)
    n_columns = math.ceil(n_candidates / CANDIDATES_PER_BLOCK)

    def choose(queries: pa.Table, offers: pa.Table) -> pa.Table:
        offers = offers.sort_by("item_b")
        pairs = [np.zeros((2, 0), np.int64)]
        for scope in set(queries["scope"].to_pylist()) & set(
            offers["scope"].unique().to_pylist()
        ):
            sides, rows = [], []
            for table, side in ((queries, "a"), (offers, "b")):
                rows.append(np.flatnonzero(table["scope"].to_numpy() == scope))
                masks = as_matrix(table[f"mask_{side}"], words).view(np.uint64)
                sides += [masks[rows[-1]], table[f"n_{side}"].to_numpy()[rows[-1]]]
            query, offer = top_k_similar(*sides, k, TIE_DECIMALS)
            pairs.append(np.stack([rows[0][query], rows[1][offer]]))
        query, offer = np.hstack(pairs)
        left = queries.drop_columns("tile").take(query)
        right = offers.drop_columns(["tile", "scope"]).take(offer)
        return pa.table(
            left.columns + right.columns, left.column_names + right.column_names
        )

    def tiles(frame: DataFrame, n_own: int, n_other: int, tile: str) -> GroupedData:
        placed = frame.withColumn("own", F.pmod(F.xxhash64("*"), n_own))
        placed = placed.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        )
        numbered = placed.selectExpr(*frame.columns, f"{tile} AS tile")
        return group_by_block(numbered, "tile", n_rows * n_columns)

    rows = tiles(classes, n_rows, n_columns, f"own * {n_columns} + other")
    columns = tiles(candidates, n_columns, n_rows, f"other * {n_columns} + own")
    schema = f"{classes.schema.toDDL()}, {candidates.drop('scope').schema.toDDL()}"
    return rows.cogroup(columns).applyInArrow(choose, schema)


def _expand_pairs(
    entries: DataFrame, wide: DataFrame | None, tile_size: int
) -> DataFrame:
    """``scope``, ``a`` < ``b`` for the entries that meet in a basket, to be aggregated at once.

    The baskets in ``wide`` are cut into tiles of about ``tile_size`` entries by hash, and each
    pair of tiles is a unit of work of its own.
    """

    def gather(rows: DataFrame, *keys: str) -> DataFrame:
        gathered = F.sort_array(F.collect_list("entry")).alias("entries")
        return repartition_across_cluster(rows, *keys).groupBy(*keys).agg(gathered)

    if wide is None:
        return explode_pairs(gather(entries, *BASKET_KEY), "entries").select(
            "scope", "a", "b"
        )

    n_tiles = F.coalesce(F.ceil(F.col("size") / tile_size), F.lit(1))
    placed = entries.join(wide, BASKET_KEY, "left").withColumns(
        {"n_tiles": n_tiles, "tile": F.pmod(F.xxhash64("entry"), n_tiles)}
    )
    tiles = materialize(gather(placed, *BASKET_KEY, "n_tiles", "tile"))
    visits = (
        tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        .where("other != tile")
        .withColumn("meeting", F.sort_array(F.array("tile", "other")))
    )
    across = (
        repartition_across_cluster(visits, *BASKET_KEY, "meeting")
        .groupBy(*BASKET_KEY, "meeting")
        .agg(F.collect_list("entries").alias("sides"))
        .select(
            "scope",
            F.get("sides", 1).alias("right"),
            F.explode(F.get("sides", 0)).alias("x"),
        )
        .select("scope", "x", F.explode("right").alias("y"))
        .select("scope", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    )
    return explode_pairs(tiles, "entries").select("scope", "a", "b").union(across)


def _pair_weight_upper_bounds(units: DataFrame) -> DataFrame:
    """Per item, its units times the most units of another item, summed over its baskets."""
    levels = units.groupBy("basket", "count").agg(F.count("*").alias("n_items"))
    top_two = top_n_per_group(levels, ["basket"], [F.desc("count")], 2)
    is_second = (F.col("rank") == 2) | (F.col("n_items") > 1)
    peaks = top_two.groupBy("basket").agg(
        F.max("count").alias("most"),
        F.max(F.when(is_second, F.col("count"))).alias("second"),
    )
    partner = F.when(F.col("count") == F.col("most"), F.col("second")).otherwise(
        F.col("most")
    )
    return (
        units.join(materialize(peaks.dropna(subset="second")), "basket")
        .groupBy("item")
        .agg(F.sum(F.col("count") * partner).alias("ceiling"))
    )


def _suffix_columns(frame: DataFrame, side: str) -> DataFrame:
    return frame.toDF(
        *(name if name == "scope" else f"{name}_{side}" for name in frame.columns)
    )


def _overlap_columns() -> Overlap:
    return Overlap(F.col("n_both"), F.col("n_a"), F.col("n_b"), F.col("n_baskets"))


def _similarity() -> Column:
    return cosine_from_counts(F.col("n_both"), F.col("n_a"), F.col("n_b"))
