"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.llm.frames import totals
from cartloom.sources.scratch import (
    materialize_counted,
    materialize_measured,
    workspace,
)

# The session's partition count is tuned for text; a graph needs far fewer, especially as it shrinks.
EDGES_PER_TASK = 250_000


def build_star_forest(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the minimum node in its component.

    Roots are not listed as nodes. Self-loops, duplicate edges and edges with a null endpoint are
    ignored. Adjacency lists are never collected, and every iteration is written to the checkpoint
    directory.
    """
    pairs = links.toDF("a", "b").where("a != b")
    oriented_edges = pairs.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    with workspace(links.sparkSession) as scratch:
        checkpoint, n_edges = materialize_counted(oriented_edges)
        while True:
            n_partitions = math.ceil(n_edges / EDGES_PER_TASK) or 1
            edges = checkpoint.coalesce(n_partitions)
            min_neighbours, metrics = materialize_measured(
                _min_neighbours(edges).coalesce(n_partitions),
                busy=F.count_if(F.col("degree") > 1),
            )
            if not metrics["busy"]:
                return scratch.result(checkpoint).toDF("node", "root")
            previous, next_edges = checkpoint, _small_star(
                _large_star(edges, min_neighbours.coalesce(n_partitions))
            )
            checkpoint, n_edges = materialize_counted(next_edges.coalesce(n_partitions))
            scratch.release(previous, min_neighbours)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour and degree of each node that has a smaller neighbour.

    In a star forest, all such nodes have degree 1.
    """
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("lowest"), F.count("*").alias("degree")
    )
    return nodes.where("lowest < node")


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(lowest.withColumnRenamed("node", "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(totals(edges, "high", lowest=F.min("low")), "high")
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()
