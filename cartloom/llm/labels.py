"""Labelled data for the classifiers: size-limited training samples and calibration data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.operators.sampling import sample_rows, seeded_hash


def to_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls and resolving conflicts to 1."""
    is_positive = (F.col("label").cast("int") > 0).cast("int")
    valid_labels = labels.dropna(subset=["doc_id", "label"])
    return valid_labels.groupBy("doc_id").agg(F.max(is_positive).alias("label"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, example: Column, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents.

    Returns ``doc_id``, ``label``, ``example`` and ``ticket`` (a seeded hash of the id). Ids are
    sampled first and broadcast to avoid shuffling the corpus. Rows sharing an id are deduplicated
    by keeping the minimum ``example``.
    """
    matched = to_binary_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = F.broadcast(sample_rows(matched, "doc_id", max_rows, seed))
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .withColumn("example", example)
    )
    sample = examples.groupBy("doc_id", "label").agg(F.min("example").alias("example"))
    return sample.withColumn("ticket", seeded_hash(seed, "doc_id"))


def collect_within_budget(
    sample: DataFrame, row_bytes: Column, max_bytes: int
) -> pa.Table:
    """Collect rows in ``ticket`` order, up to a total size of ``max_bytes``.

    ``sample`` must be materialized and have a bounded row count.
    """
    candidates = sample.where(row_bytes <= max_bytes)
    sizes = (
        candidates.select("ticket", row_bytes.alias("size")).toArrow().sort_by("ticket")
    )
    selected = sizes["ticket"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    ]
    within_budget = (
        F.col("ticket") <= int(selected[-1]) if len(selected) else F.lit(False)
    )
    return candidates.where(within_budget).toArrow().sort_by("ticket")
