"""Frequent itemset mining: three independent pair miners and a level-wise search for any length.

Every pair miner returns the schema of :func:`cartloom.operators.cooccurrence.count_pairs`. A scope
has at most (mean basket size / minimum support) frequent items regardless of data volume, which
bounds the size of the bitmap matrices. Only regular baskets are collected into arrays; wide baskets
stay in long format.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.numbers import reaches_share
from cartloom.kernels import bitmaps
from cartloom.operators.baskets import BASKET_KEY, ITEM_KEY, Baskets
from cartloom.operators.cooccurrence import count_pairs, generate_basket_pairs
from cartloom.operators.frames import repartition_across_cluster, union_all
from cartloom.operators.rules import filter_by_support
from cartloom.operators.vocabulary import CooccurrenceMatrix
from cartloom.sources.scratch import materialize, materialize_counted

# Approximate number of baskets per block when the ECLAT miner intersects bitmaps.
BASKETS_PER_BLOCK = 16_384


def frequent_items_and_pairs(
    baskets: Baskets, min_support: float, min_baskets: int = 1
) -> DataFrame:
    """Return frequent pairs and items, encoding single items as ``item_a`` = ``item_b``."""
    if baskets.has_few_items:
        counts = CooccurrenceMatrix.of_members(baskets.members).itemsets(min_baskets)
    else:
        singletons = baskets.items.join(baskets.census.totals, "scope")
        pairs = count_pairs(
            baskets,
            lambda pair: (pair.n_both >= min_baskets)
            & reaches_share(pair.n_both, pair.n_baskets, min_support),
        )
        counts = pairs.union(
            singletons.select("scope", "item", "item", "n", "n", "n", "n_baskets")
        )
    return filter_by_support(counts, min_support, min_baskets)


def apriori_pairs(baskets: Baskets, min_support: float) -> DataFrame:
    """Mine frequent pairs with Apriori, counting pairs of frequent items in each basket."""
    return frequent_items_and_pairs(baskets, min_support).where("item_a < item_b")


def fp_growth_pairs(baskets: Baskets, min_support: float) -> DataFrame:
    """Mine frequent pairs from each item's conditional pattern base in an FP-tree.

    The tree is stored as a DataFrame of nodes, so it does not have to fit in one task. Spark ML's
    ``FPGrowth`` cannot be limited to pairs and would enumerate every subset of a large basket that
    was ordered a few times. Pairs from wide baskets are counted separately, in tiles.
    """
    regular, wide = baskets.by_width(_filter_frequent_items(baskets, min_support))
    items_by_frequency = F.sort_array(F.collect_list(F.struct(-F.col("n"), "item")))[
        "item"
    ]
    paths = regular.groupBy(*BASKET_KEY).agg(items_by_frequency.alias("path"))
    path_counts = paths.groupBy("scope", "path").count()
    nodes = (
        path_counts.select("*", F.posexplode("path").alias("depth", "x"))
        .groupBy("scope", "x", F.slice("path", 1, F.col("depth")).alias("ancestors"))
        .agg(F.sum("count").alias("count"))
    )
    counts = nodes.select("scope", "x", F.explode("ancestors").alias("y"), "count")
    if wide is not None:
        counts = counts.union(
            generate_basket_pairs(wide).selectExpr("scope", "a.item", "b.item", "1")
        )
    return _frequent_pairs(baskets, counts, min_support)


def eclat_pairs(baskets: Baskets, min_support: float) -> DataFrame:
    """Mine frequent pairs with ECLAT, intersecting per-item basket bitmaps in each block."""
    n_blocks = max(1, math.ceil(baskets.census.n_baskets / BASKETS_PER_BLOCK))
    members = _filter_frequent_items(baskets, min_support).select(
        *BASKET_KEY,
        "item",
        F.pmod(F.xxhash64("basket"), F.lit(n_blocks)).alias("block"),
    )
    schema = members.selectExpr(
        "scope", "item AS x", "item AS y", "block AS count"
    ).schema
    blocks = repartition_across_cluster(members, "scope", "block").groupBy(
        "scope", "block"
    )
    return _frequent_pairs(
        baskets, blocks.applyInPandas(bitmaps.intersect, schema), min_support
    )


# Listed in priority order, which is used to deduplicate rules when merging the miners' results.
PAIR_MINERS: dict[str, Callable[[Baskets, float], DataFrame]] = {
    "FP-Growth": fp_growth_pairs,
    "Apriori": apriori_pairs,
    "ECLAT-style": eclat_pairs,
}


def frequent_itemsets(
    baskets: Baskets,
    min_support: float,
    min_baskets: int = 1,
    max_length: float = math.inf,
) -> DataFrame:
    """Mine all itemsets that meet both ``min_support`` and ``min_baskets``.

    Returns ``scope``, ``items`` (sorted ascending), ``n`` and ``n_baskets``.

    For itemsets longer than pairs, each basket is stored as rows of a frequent prefix and a suffix
    of items known to extend it. The cost per basket therefore scales with the number of frequent
    itemsets it contains rather than the number of its subsets.
    """
    items_and_pairs = frequent_items_and_pairs(
        baskets, min_support, min_baskets
    ).selectExpr(
        "scope", "array_distinct(array(item_a, item_b)) AS items", "n_both", "n_baskets"
    )
    if max_length <= 2:
        return items_and_pairs.where(F.size("items") <= max_length).withColumnRenamed(
            "n_both", "n"
        )

    levels = [materialize(items_and_pairs)]
    level = levels[0].where(F.size("items") == 2)
    suffixes = _initial_tails(baskets, level)
    for length in count(3):
        suffixes = materialize(_extend_prefixes(suffixes, level))
        frequent = filter_by_support(
            _count_extensions(suffixes), min_support, min_baskets
        )
        level, n_itemsets = materialize_counted(frequent)
        levels.append(level)
        # A frequent itemset at the next level requires length + 1 frequent subsets at this level.
        if length >= max_length or n_itemsets <= length:
            break
    return union_all(levels).withColumnRenamed("n_both", "n")


def _count_extensions(suffixes: DataFrame) -> DataFrame:
    candidate = F.array_append("prefix", F.col("last")).alias("items")
    return (
        suffixes.withColumn("last", F.explode("tail"))
        .groupBy("scope", candidate)
        .agg(F.sum("count").alias("n_both"), F.max("n_baskets").alias("n_baskets"))
    )


def _initial_tails(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Build single-item prefixes and their suffixes from the items in frequent ``pairs``.

    Identical regular baskets are merged and counted.
    """
    pair_items = pairs.select("scope", F.explode("items").alias("item")).distinct()
    regular, wide = baskets.by_width(baskets.members_of(pair_items))
    basket_counts = (
        regular.groupBy(*BASKET_KEY)
        .agg(F.sort_array(F.collect_list("item")).alias("tail"))
        .where(F.size("tail") > 2)
        .groupBy("scope", "tail")
        .count()
    )
    suffixes = _explode_suffixes(
        basket_counts.withColumn("prefix", F.slice("tail", 1, 0))
    )
    return (
        suffixes
        if wide is None
        else suffixes.unionByName(_wide_basket_suffixes(wide, pairs))
    )


def _wide_basket_suffixes(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each item, collect the later items in its basket that form a frequent pair with it."""
    partners = pairs.selectExpr("scope", "items[0] AS item", "items[1] AS partner")
    basket_items = members.withColumnRenamed("item", "partner")
    return (
        members.join(partners, ITEM_KEY)
        .join(basket_items, [*BASKET_KEY, "partner"], "semi")
        .groupBy(*BASKET_KEY, F.array("item").alias("prefix"))
        .agg(
            F.sort_array(F.collect_list("partner")).alias("tail"),
            F.lit(1).alias("count"),
        )
        .drop("basket")
    )


def _extend_prefixes(suffixes: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Prune suffixes to the extensions found in ``itemsets``, then grow each prefix by one item."""
    prefix = F.slice("items", 1, F.size("items") - 1).alias("prefix")
    extensions = itemsets.groupBy("scope", "n_baskets", prefix).agg(
        F.collect_list(F.element_at("items", -1)).alias("extensions")
    )
    matched = suffixes.drop("n_baskets").join(extensions, ["scope", "prefix"])
    pruned = matched.withColumn("tail", F.array_intersect("tail", "extensions"))
    return _explode_suffixes(pruned.drop("extensions"))


def _explode_suffixes(suffixes: DataFrame) -> DataFrame:
    """Emit one row per ``tail`` item except the last.

    The item is appended to ``prefix``, and the items after it become the new ``tail``.
    """
    exploded = suffixes.select("*", F.posexplode("tail").alias("place", "next"))
    extended = exploded.where(F.col("place") + 1 < F.size("tail")).withColumns(
        {
            "prefix": F.array_append("prefix", F.col("next")),
            "tail": F.slice("tail", F.col("place") + 2, F.size("tail")),
        }
    )
    return extended.drop("place", "next")


def _filter_frequent_items(baskets: Baskets, min_support: float) -> DataFrame:
    items = baskets.items.join(baskets.census.totals, "scope")
    frequent = items.where(reaches_share(F.col("n"), F.col("n_baskets"), min_support))
    return baskets.members_of(materialize(frequent))


def _frequent_pairs(
    baskets: Baskets, partial_counts: DataFrame, min_support: float
) -> DataFrame:
    """Sum ``count`` per unordered pair (``x``, ``y``) and filter by minimum support."""
    pair_cols = F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b")
    return (
        partial_counts.groupBy("scope", *pair_cols)
        .agg(F.sum("count").alias("n_both"))
        .join(baskets.census.totals, "scope")
        .where(reaches_share(F.col("n_both"), F.col("n_baskets"), min_support))
        .join(
            baskets.items.selectExpr("scope", "item AS item_a", "n AS n_a"),
            ["scope", "item_a"],
        )
        .join(
            baskets.items.selectExpr("scope", "item AS item_b", "n AS n_b"),
            ["scope", "item_b"],
        )
    )
