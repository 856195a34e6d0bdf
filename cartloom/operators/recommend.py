"""Batch top-k recommendations that do not require a user's history to fit in one row or task.

Each operator returns ``user`` and ``entries``, a list of items the user does not own, in the format
described in :mod:`cartloom.functions.lists`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.lists import make_entry
from cartloom.functions.numbers import TIE_DECIMALS, rounded_sort_key
from cartloom.kernels import votes
from cartloom.operators.baskets import BasketStats
from cartloom.operators.frames import group_by_block, collect_sorted_list
from cartloom.operators.ranking import (
    Ordering,
    top_n_per_large_group,
    global_top_n,
    top_n_per_group,
    with_row_number,
)
from cartloom.operators.skew import fan_out
from cartloom.sources.scratch import materialize, materialize_measured

# Extra top items to fetch beyond k. Users who own more than this many use the full ranking.
TOP_ITEMS_MARGIN = 250
HOLDINGS_PER_BLOCK = 40_000
# Limits on the number and length of broadcast neighbor lists.
BROADCAST_LISTS = 4096
BROADCAST_LIST_LENGTH = 256


def collect_ranked_entries() -> Column:
    """Aggregate a bounded group of ``item``, ``score`` and ``rank`` rows into a list."""
    return collect_sorted_list(make_entry(F.col("item"), F.col("score")), "rank")


def build_top_k_lists(candidates: DataFrame, order_by: Ordering, k: int) -> DataFrame:
    """Collect each user's top ``k`` candidates (``user``, ``item``, ``score``) by ``order_by``."""
    top_k = top_n_per_group(candidates, ["user"], order_by, k)
    return top_k.groupBy("user").agg(collect_ranked_entries().alias("entries"))


def recommend_unowned_items(
    users: DataFrame,
    owned: DataFrame,
    candidates: DataFrame,
    k: int,
    shelf: Sequence[str] = (),
    margin: int = TOP_ITEMS_MARGIN,
) -> DataFrame:
    """Add each user's top ``k`` unowned ``candidates`` (``item``, ``score``) to ``users``.

    Ties are broken by ascending item. ``owned`` contains distinct (``user``, ``item``) rows.
    ``shelf`` optionally names columns shared by ``users`` and ``candidates``; users only receive
    candidates that match on those columns.

    A short list of top items covers nearly all users. Those who own too many of these items fall
    back to the full ranking, which is only computed when needed.
    """
    shelf = list(shelf)
    order_by = [-F.col("score"), "item"]
    if shelf:
        top_items = materialize(
            top_n_per_large_group(candidates, shelf, order_by, k + margin)
        )
    else:
        top_items = materialize(global_top_n(candidates, order_by, k + margin))
    top_lists = top_items.groupBy(*shelf).agg(collect_ranked_entries().alias("head"))
    owned_by_user = owned.join(top_items, "item", "left_semi").groupBy("user")
    exclusions, metrics = materialize_measured(
        owned_by_user.agg(F.collect_list("item").alias("taken")),
        taken=F.max(F.size("taken")),
    )
    user_lists = users.join(exclusions, "user", "left")
    user_lists = (
        user_lists.join(top_lists, shelf)
        if shelf
        else user_lists.withColumn("head", top_lists.scalar())
    )
    unowned = F.filter(
        F.slice("head", 1, F.size("taken") + k),
        lambda entry: ~F.array_contains("taken", entry["item"]),
    )
    entries = F.slice(F.when(F.isnull("taken"), F.col("head")).otherwise(unowned), 1, k)

    if (metrics["taken"] or 0) > margin:
        fallback_users = materialize(
            user_lists.where(F.size("taken") > margin).select("user", *shelf)
        )
        ranking = with_row_number(candidates, order_by, shelf)
        fallback_items = _unowned_positions(fallback_users, owned, ranking, k).join(
            ranking, [*shelf, "position"]
        )
        user_lists = user_lists.join(
            materialize(build_top_k_lists(fallback_items, ["position"], k)),
            "user",
            "left",
        )
        entries = F.coalesce("entries", entries)
    return user_lists.select(*users.columns, entries.alias("entries"))


def by_similarity(
    user_items: DataFrame, neighbors: DataFrame, stats: BasketStats, k: int
) -> DataFrame:
    """Recommend the top ``k`` items by total similarity to the items each user owns.

    ``user_items`` has one (``user``, ``item``, ``source``) row per owned item. ``neighbors`` maps
    each ``source`` to a list of ``entries`` scored by similarity. ``stats`` treats each user's
    owned items as one basket.

    This is a sparse matrix multiplication over blocks of users. Each neighbor list is shuffled once
    per block that needs it rather than once per user, and the most replicated lists are broadcast
    instead. Users with wide baskets are excluded from the blocks and scored with a distributed
    aggregation.
    """
    heavy_users = stats.wide.select(F.col("basket").alias("user"))
    sc = user_items.sparkSession.sparkContext
    n_blocks = max(
        math.ceil(stats.n_members / HOLDINGS_PER_BLOCK), sc.defaultParallelism
    )
    regular_user_items = (
        user_items.join(heavy_users, "user", "left_anti")
        if stats.n_wide
        else user_items
    )
    blocks = regular_user_items.withColumn(
        "block", F.pmod(F.hash("user"), F.lit(n_blocks))
    )
    block_sources, shuffled_lists, broadcast_lists = (
        blocks.select("block", "source"),
        neighbors,
        None,
    )
    if stats.n_members > HOLDINGS_PER_BLOCK:
        hot_lists = _most_replicated_lists(regular_user_items, neighbors, n_blocks)
        block_sources, shuffled_lists = (
            df.join(F.broadcast(hot_lists.select("source")), "source", "left_anti")
            for df in (block_sources, neighbors)
        )
        broadcast_lists = sc.broadcast(hot_lists.toArrow())
    block_neighbors = fan_out(
        block_sources.distinct(), shuffled_lists, ["source"], most_per_key=n_blocks
    )

    def score_block(owned: pa.Table, neighbor_lists: pa.Table) -> pa.Table:
        if broadcast_lists is not None:
            mask = pc.is_in(broadcast_lists.value["source"], pc.unique(owned["source"]))
            neighbor_lists = neighbor_lists.select(["source", "entries"])
            neighbor_lists = pa.concat_tables(
                [
                    neighbor_lists,
                    broadcast_lists.value.filter(mask).cast(neighbor_lists.schema),
                ]
            )
        return votes.top_k_per_user(owned, neighbor_lists, k, TIE_DECIMALS)

    heavy_user_recs = _score_items_distributed(
        user_items.join(heavy_users, "user"), neighbors, stats.n_wide, k
    )
    regular_user_recs = (
        group_by_block(blocks, "block", n_blocks)
        .cogroup(group_by_block(block_neighbors, "block", n_blocks))
        .applyInArrow(score_block, heavy_user_recs.schema.toNullable())
    )
    return (
        regular_user_recs.union(heavy_user_recs) if stats.n_wide else regular_user_recs
    )


def _most_replicated_lists(
    user_items: DataFrame, neighbors: DataFrame, n_blocks: int
) -> DataFrame:
    """Return the neighbor lists with the highest estimated shuffle cost (copies * length)."""
    copies = F.least(F.count("*"), F.lit(n_blocks)).alias("copies")
    copy_counts = user_items.groupBy("source").agg(copies).where("copies > 1")
    lengths = neighbors.select("source", F.size("entries").alias("length"))
    costs = copy_counts.join(
        lengths.where(F.col("length") <= BROADCAST_LIST_LENGTH), "source"
    )
    top_sources = costs.orderBy(F.expr("-copies * length"), "source").limit(
        BROADCAST_LISTS
    )
    hot_lists = neighbors.join(F.broadcast(top_sources), "source", "left_semi")
    return materialize(hot_lists.select("source", "entries"))


def _score_items_distributed(
    user_items: DataFrame, neighbors: DataFrame, n_users: int, k: int
) -> DataFrame:
    weights = user_items.groupBy("user", "source").count()
    contributions = fan_out(weights, neighbors, ["source"], n_users).select(
        "*", F.inline("entries")
    )
    scores = contributions.groupBy("user", "item").agg(
        F.expr("sum(count * score) AS score")
    )
    unowned = scores.join(user_items, ["user", "item"], "left_anti")
    return build_top_k_lists(
        unowned, [rounded_sort_key(F.col("score")).desc(), "item"], k
    )


def _unowned_positions(
    users: DataFrame, owned: DataFrame, ranking: DataFrame, k: int
) -> DataFrame:
    """Return unowned positions in ``ranking`` for each user, including at least the first ``k``.

    Each of the first k is at most k positions after either the start or an owned position.
    """
    group_cols = [name for name in users.columns if name != "user"]
    ranked = users.join(owned, "user").join(ranking, [*group_cols, "item"])
    owned_positions = ranked.select(*users.columns, "position")
    start_positions = owned_positions.union(users.withColumn("position", F.lit(0)))
    next_positions = F.explode(F.sequence(F.col("position") + 1, F.col("position") + k))
    return start_positions.withColumn("position", next_positions).subtract(
        owned_positions
    )
