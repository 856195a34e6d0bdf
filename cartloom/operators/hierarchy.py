"""Exact Ward hierarchical clustering of any number of items from sparse similarities.

The distance between two items is 1 - similarity, so nearly all distances are exactly 1. Only the
nonzero edge weights (``bond``, 1 minus the squared distance) are stored. With ``density`` as the
intra-cluster edge weight per member, Ward's squared distance between clusters a and b is::

    1 + 2 * (size_b * density_a + size_a * density_b - bond_ab) / (size_a + size_b)

Mutual nearest neighbours are guaranteed to merge, so Spark merges all such pairs in each
iteration. The final merges are sequential and run on the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.numbers import TIE_DECIMALS, rounded_sort_key
from cartloom.kernels.linkage import sparse_ward_merges
from cartloom.operators.components import connected_components
from cartloom.operators.frames import create_inline_table, union_all
from cartloom.operators.ranking import top_n_per_large_group, with_row_number
from cartloom.sources.scratch import materialize, materialize_counted

# Finish on the driver once the graph has at most this many clusters and edges combined.
SMALL_GRAPH = 500_000


def ward_hierarchy(items: DataFrame, similarities: DataFrame) -> DataFrame:
    """Return all merges: 1-based ``step``, ``left`` < ``right``, ``height`` and merged ``size``.

    ``items`` has one column of distinct names. ``similarities`` has two names and a score from 0
    to 1 for each pair with nonzero similarity. A cluster is named after its smallest member.
    Heights equal to nine decimal places are tied, and ties are broken by ascending name.
    """
    singletons = items.toDF("name").selectExpr("name", "1L AS size", "0D AS inner")
    edges = similarities.toDF("a", "b", "s").selectExpr("a", "b", "s * (2 - s) AS bond")
    clusters, n_clusters = materialize_counted(singletons)
    edges, n_edges = materialize_counted(edges)
    merge_batches = []
    while n_clusters > 1 and n_clusters + n_edges > SMALL_GRAPH:
        merges = materialize(_find_mutual_nearest_neighbors(clusters, edges))
        clusters, n_clusters = materialize_counted(_merge_clusters(clusters, merges))
        edges, n_edges = materialize_counted(_merge_edge_weights(edges, merges))
        merge_batches.append(merges.drop("inner"))
    merges = union_all([*merge_batches, _finish_on_driver(clusters, edges)])
    ordered = with_row_number(
        merges, [rounded_sort_key(F.col("height")), "left", "right"]
    )
    return ordered.selectExpr("position AS step", "left", "right", "height", "size")


def cut_hierarchy(items: DataFrame, merges: DataFrame, n_groups: int) -> DataFrame:
    """Cut the dendrogram into ``n_groups``, mapping each ``name`` to a representative ``group``."""
    applied_merges = merges.where(F.col("step") <= items.count() - n_groups)
    components = connected_components(
        applied_merges.selectExpr("left AS a", "right AS b")
    )
    assignments = items.toDF("node").join(components, "node", "left")
    return assignments.selectExpr("node AS name", "coalesce(component, node) AS group")


def _find_mutual_nearest_neighbors(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one merge per pair of clusters that are mutual nearest neighbours.

    Among non-adjacent clusters of a given size, the nearest is the one with the lowest density.
    The number of distinct sizes is less than sqrt(2 * number of items).
    """
    stats = clusters.withColumn("density", F.col("inner") / F.col("size"))
    src, dst = (
        stats.select(F.col("name").alias(endpoint), F.struct("*").alias(side))
        for endpoint, side in (("a", "own"), ("b", "other"))
    )
    least_dense = top_n_per_large_group(
        stats, ["size"], [rounded_sort_key(F.col("density")), "name"], 2
    )
    least_dense_structs = [
        F.struct(
            *(F.lit(row[name]).cast(dtype).alias(name) for name, dtype in stats.dtypes)
        )
        for row in least_dense.collect()
    ]
    adjacent = edges.union(edges.select("b", "a", "bond")).join(src, "a").join(dst, "b")
    non_adjacent = src.select(
        "own", F.explode(F.array(*least_dense_structs)), F.lit(0.0)
    )
    numerator = F.expr("other.size * own.density + own.size * other.density - bond")
    height = F.sqrt(
        F.greatest(1 + 2 * numerator / F.expr("own.size + other.size"), F.lit(0.0))
    )
    merge = F.struct(
        rounded_sort_key(height),
        F.least("own.name", "other.name").alias("left"),
        F.greatest("own.name", "other.name").alias("right"),
        height.alias("height"),
        F.expr("own.size + other.size").alias("size"),
        F.expr("own.inner + other.inner + bond").alias("inner"),
    )
    candidates = (
        adjacent.select("own", "other", "bond")
        .union(non_adjacent)
        .where("own.name != other.name")
    )
    nearest = candidates.groupBy("own.name").agg(F.min(merge).alias("merge"))
    pair_counts = nearest.groupBy("merge.left", "merge.right")
    pair_counts = pair_counts.agg(
        F.count("*").alias("votes"), F.min("merge").alias("merge")
    )
    return pair_counts.where("votes = 2").select(
        "left", "right", "merge.height", "merge.size", "merge.inner"
    )


def _merge_clusters(clusters: DataFrame, merges: DataFrame) -> DataFrame:
    merged = merges.select(F.explode(F.array("left", "right")).alias("name"))
    return clusters.join(merged, "name", "anti").union(
        merges.select("left", "size", "inner")
    )


def _merge_edge_weights(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in "ab":
        joined = edges.join(
            merges.selectExpr(f"right AS {endpoint}", "left"), endpoint, "left"
        )
        edges = joined.withColumn(endpoint, F.coalesce("left", endpoint)).drop("left")
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where("a != b").groupBy(*endpoints).agg(F.sum("bond").alias("bond"))


def _finish_on_driver(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    cluster_table = clusters.toArrow().sort_by("name")
    edge_table = edges.toArrow()
    endpoints = np.array(
        [pc.index_in(edge_table[col], cluster_table["name"]).to_numpy() for col in "ab"]
    )
    sizes = cluster_table["size"].to_numpy()
    intra_weights = cluster_table["inner"].to_numpy()
    merges = sparse_ward_merges(
        sizes, intra_weights, endpoints, edge_table["bond"].to_numpy(), TIE_DECIMALS
    )
    names = cluster_table["name"].to_pylist()
    name_type = dict(clusters.dtypes)["name"]
    return create_inline_table(
        clusters.sparkSession,
        [
            (names[left], names[right], height, size)
            for left, right, height, size in merges
        ],
        f"left {name_type}, right {name_type}, height double, size bigint",
    )
