"""Balanced sharding that co-locates linked documents, using balanced label propagation.

Linked documents are first distributed evenly. In each iteration, every document counts its
neighbours per shard and proposes a move to the shard with the most; moves are accepted subject to
shard capacity (Ugander and Backstrom, 2013). Unlinked documents are then used to even out the loads.

Assignments are made per *cell*, a hash bucket of documents. The number of cells depends on the
number of shards, not on the size of the corpus.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cartloom.llm.frames import (
    DUPLICATES_PER_TASK,
    compact_partitions,
    number_duplicates,
    pack_rows,
    totals,
    unpack_rows,
)
from cartloom.operators.frames import create_inline_table
from cartloom.operators.ranking import running_total
from cartloom.operators.sampling import DEFAULT_SEED, seeded_hash
from cartloom.sources.scratch import (
    Workspace,
    materialize,
    materialize_counted,
    materialize_measured,
    workspace,
)

_CELLS_PER_SHARD = 16
_MOVE_CELLS_PER_SHARD = 128
# Stop after two consecutive iterations whose edge cut is not below this fraction of the best so far.
_CONVERGENCE_RATIO = 0.99


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    size: Column | None = None,
    slack: float = 0.01,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each document's ``size``, 0-based ``shard`` and contiguous 0-based ``slot`` in that shard.

    ``links`` has two columns of document ids. The assignment aims to minimise cross-shard links,
    and no move grows a shard beyond ``1 + slack`` times the mean load; larger groups are split.
    ``size`` defaults to :func:`stored_size`. Slot order is pseudo-random within each shard.

    Rows with the same id are duplicates and share a shard, unless they number in the hundreds or
    exceed shard capacity, in which case they are treated as an ordinary linked group. Rows with a
    null id have no links. Links are deduplicated; self-links and links with a null or unknown
    endpoint are ignored. Sizes that are null or below 1 are treated as 1, and a document larger
    than a shard overflows it. Empty input returns no rows. Other columns pass through, unless their
    names collide with an added column.
    """
    if n_shards < 1 or slack < 0:
        raise ValueError("there must be a shard, and the slack can't be negative")
    size = stored_size("text") if size is None else size
    node = F.when(F.col("doc_id").isNull(), F.xxhash64(F.to_json(F.struct("*"))))
    rows = pack_rows(
        docs,
        node=node.otherwise(seeded_hash(seed, "doc_id")),
        size=F.greatest(size.cast("bigint"), F.lit(1)),
    )
    id_type = docs.select("doc_id").dtypes[0][1]
    endpoints = (
        seeded_hash(seed, F.col(name).cast(id_type)).alias(name) for name in "ab"
    )
    pairs = links.toDF("a", "b").where("a != b").select(*endpoints)
    with workspace(docs.sparkSession) as scratch:
        pairs, n_pairs = materialize_counted(pairs)
        n_graph_rows = docs.count() + 2 * n_pairs
        nodes, edges, metrics = _build_graph(rows, pairs, n_graph_rows)
        capacity = (1 + slack) * metrics["size"] / n_shards
        if (
            metrics["most_copies"] > DUPLICATES_PER_TASK
            or metrics["largest_copies"] > capacity
        ):
            rows, duplicate_links = _split_oversized_nodes(
                rows, nodes, capacity, scratch
            )
            scratch.release(nodes, edges)
            n_graph_rows += 2 * duplicate_links.count()
            nodes, edges, _ = _build_graph(
                rows, pairs.union(duplicate_links), n_graph_rows
            )
        scratch.release(pairs)
        linked, loads = _balance_shards(
            nodes.where("linked").drop("linked"), [0] * n_shards
        )
        linked, loads = _propagate_labels(
            linked, edges, n_graph_rows, loads, capacity, scratch
        )
        unlinked, _ = _balance_shards(
            nodes.where("linked IS NULL").drop("linked"), loads
        )
        slot_offsets = running_total(
            materialize(linked.unionByName(unlinked)), "rows", ["node"], ["shard"]
        )
        slot_offsets = scratch.result(
            compact_partitions(
                slot_offsets.select("node", "shard", "before"), n_graph_rows
            )
        )

    duplicate_idx = F.row_number().over(Window.partitionBy("node").orderBy("size")) - 1
    return unpack_rows(
        rows.join(slot_offsets, "node"),
        "size",
        "shard",
        slot=F.col("before") + duplicate_idx,
    )


def stored_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of a text plus one separator byte, or 1 for null."""
    return F.coalesce(F.octet_length(text).cast("bigint"), F.lit(0)) + 1


def group_links(docs: DataFrame, group: Column) -> DataFrame:
    """Link each document to the minimum id in its ``group``, skipping null groups."""
    members, n_members = materialize_counted(
        docs.select("doc_id", group.alias("group")).dropna()
    )
    leaders = compact_partitions(
        totals(members, "group", leader=F.min("doc_id")), n_members
    )
    linked = compact_partitions(members.join(leaders, "group"), n_members)
    return linked.select("doc_id", "leader").where("doc_id != leader")


def sort_by_shard(sharded: DataFrame) -> DataFrame:
    """Range-partition and sort rows by shard and slot; a shard may span multiple partitions."""
    return sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard; file name order matches slot order."""
    sort_by_shard(sharded).write.partitionBy("shard").parquet(path)


def _build_graph(
    rows: DataFrame, pairs: DataFrame, n_graph_rows: int
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Return the nodes (with ``size`` and ``rows``), the edges, and metrics for capacity checks."""
    edges = materialize(compact_partitions(_edges(pairs), n_graph_rows))
    node_sizes = rows.groupBy("node").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    linked_nodes = edges.select("node", F.lit(True).alias("linked")).distinct()
    nodes, metrics = materialize_measured(
        compact_partitions(node_sizes.join(linked_nodes, "node", "left"), n_graph_rows),
        size=F.coalesce(F.sum("size"), F.lit(0)),
        most_copies=F.coalesce(F.max("rows"), F.lit(0)),
        largest_copies=F.coalesce(
            F.max(F.when(F.col("rows") > 1, F.col("size"))), F.lit(0)
        ),
    )
    return nodes, edges, metrics


def _split_oversized_nodes(
    rows: DataFrame, nodes: DataFrame, capacity: float, scratch: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Split oversized nodes into one per duplicate; return all rows and links to the original nodes."""
    too_many = F.col("rows") > DUPLICATES_PER_TASK
    too_large = (F.col("rows") > 1) & (F.col("size") > capacity)
    oversized = scratch.result(nodes.where(too_many | too_large).select("node"))
    duplicates = scratch.result(
        number_duplicates(rows.join(oversized, "node", "semi"), ["node"])
    )
    new_node = F.when(F.col("repeat") > 0, F.xxhash64("node", "repeat")).otherwise(
        F.col("node")
    )
    split_rows = duplicates.withColumn("node", new_node).drop("repeat")
    links = duplicates.where("repeat > 0").select(new_node, "node")
    return rows.join(oversized, "node", "anti").unionByName(split_rows), links


def _edges(pairs: DataFrame) -> DataFrame:
    """Return each distinct link in both directions, flagging ``a`` to ``b`` as ``outgoing``."""
    a, b = F.col("a"), F.col("b")
    directions = [
        F.struct(
            src.alias("node"), dst.alias("neighbour"), F.lit(outgoing).alias("outgoing")
        )
        for src, dst, outgoing in ((a, b, True), (b, a, False))
    ]
    grouped_edges = pairs.select(F.inline(F.array(*directions))).groupBy(
        "node", "neighbour"
    )
    is_one_way = F.min("outgoing") == F.max("outgoing")
    outgoing = F.when(is_one_way, F.min("outgoing")).otherwise(
        F.col("node") < F.col("neighbour")
    )
    return grouped_edges.agg(outgoing.alias("outgoing"))


def _balance_shards(nodes: DataFrame, loads: list[int]) -> tuple[DataFrame, list[int]]:
    """Add a ``shard`` by greedily assigning cells, largest first, to the least-loaded shard."""
    n_buckets = _CELLS_PER_SHARD * len(loads)
    size_class = F.floor(F.log2("size") / 2)
    bucketed = nodes.withColumn(
        "cell", size_class * n_buckets + F.pmod("node", n_buckets)
    )
    cell_sizes = bucketed.groupBy("cell").agg(F.sum("size")).collect()
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    loads, assignments = list(loads), []
    for cell, size in sorted(cell_sizes, key=lambda row: (-row[1], row[0])):
        shard = load_heap[0][1]
        loads[shard] += size
        heapq.heapreplace(load_heap, (loads[shard], shard))
        assignments.append((cell, shard))
    shard_lookup = create_inline_table(
        nodes.sparkSession, assignments, "cell bigint, shard int"
    )
    return bucketed.join(F.broadcast(shard_lookup), "cell").drop("cell"), loads


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    n_graph_rows: int,
    loads: list[int],
    capacity: float,
    scratch: Workspace,
) -> tuple[DataFrame, list[int]]:
    """Move nodes to their neighbours' shards; return the best assignment found and its loads.

    Iterations alternate between outgoing and incoming edges so that two nodes don't keep swapping
    shards. Only the best and the latest iteration stay materialized.
    """
    cell_keys = ["shard", "target", "worth", "lane"]
    n_buckets = math.ceil(_MOVE_CELLS_PER_SHARD / len(loads))
    best, best_loads, best_cut = assignments, loads, math.inf
    checkpoints = []
    stalled_iterations = 0
    outgoing = True
    while True:
        proposals, metrics = materialize_measured(
            _propose_moves(assignments, edges, n_graph_rows, outgoing), cut=F.sum("cut")
        )
        edge_cut = metrics["cut"] or 0
        stalled_iterations = (
            0 if edge_cut < _CONVERGENCE_RATIO * best_cut else stalled_iterations + 1
        )
        if edge_cut < best_cut:
            best, best_loads, best_cut = proposals, loads, edge_cut
        scratch.release(
            *(checkpoint for checkpoint in checkpoints if checkpoint is not best)
        )
        checkpoints.append(proposals)
        if not edge_cut or stalled_iterations == 2:
            return best.select(assignments.columns), best_loads

        proposals = proposals.withColumn("lane", F.pmod(F.xxhash64("node"), n_buckets))
        moves = (
            proposals.dropna(subset="worth")
            .groupBy(cell_keys)
            .agg(F.sum("size").alias("size"))
        )
        accepted, loads = select_feasible_moves(moves.collect(), loads, capacity)
        move_lookup = create_inline_table(
            assignments.sparkSession,
            [(*(move[name] for name in cell_keys), move.target) for move in accepted],
            "shard int, target int, worth bigint, lane bigint, granted int",
        )
        moved = proposals.join(F.broadcast(move_lookup), cell_keys, "left")
        assignments = moved.withColumn("shard", F.coalesce("granted", "shard")).select(
            assignments.columns
        )
        outgoing = not outgoing


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, n_graph_rows: int, outgoing: bool
) -> DataFrame:
    """Add each node's ``cut`` edge count, best ``target`` shard and move priority (``worth``).

    The priority is the floored log2 of same-shard links gained per byte, or null if there is no gain.
    """
    neighbours = assignments.select(
        F.col("node").alias("neighbour"), F.col("shard").alias("target")
    )
    neighbour_counts = (
        compact_partitions(edges.join(neighbours, "neighbour"), n_graph_rows)
        .groupBy("node", "target")
        .agg(
            F.count("*").alias("votes"),
            F.max(F.col("outgoing") == outgoing).alias("eligible"),
        )
    )
    is_cross_shard = F.col("target") != F.col("shard")
    candidate = F.struct("votes", F.xxhash64("node", "target"), "target")
    node_stats = assignments.join(neighbour_counts, "node", "left").groupBy(
        assignments.columns
    )
    node_stats = node_stats.agg(
        F.sum(F.when(is_cross_shard, F.col("votes"))).alias("cut"),
        F.sum(F.when(~is_cross_shard, F.col("votes")).otherwise(0)).alias("at_home"),
        F.max(F.when(is_cross_shard & F.col("eligible"), candidate)).alias("best"),
    )
    gain = F.col("best.votes") - F.col("at_home")
    priority = F.when(gain > 0, F.floor(F.log2(gain / F.col("size"))))
    proposals = node_stats.select(
        *assignments.columns, "cut", "best.target", priority.alias("worth")
    )
    return compact_partitions(proposals, n_graph_rows)


def select_feasible_moves(
    moves: list[Row], loads: list[int], capacity: float
) -> tuple[list[Row], list[int]]:
    """Return the accepted moves and resulting loads, without growing any shard beyond ``capacity``.

    All moves are applied tentatively so that swaps between full shards can succeed. Overloaded shards
    then roll back their lowest-priority incoming moves, which may cascade to the source shards.
    """
    limits, loads = [max(capacity, load) for load in loads], list(loads)
    moves_by_target = defaultdict(list)
    for move in sorted(moves, key=lambda move: (-move.worth, move.size, move)):
        moves_by_target[move.target].append(move)
        loads[move.shard] -= move.size
        loads[move.target] += move.size
    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        while loads[shard] > limits[shard]:
            move = moves_by_target[shard].pop()
            loads[shard] -= move.size
            loads[move.shard] += move.size
            pending_shards.append(move.shard)
    return [move for accepted in moves_by_target.values() for move in accepted], loads
