"""Customer-to-segment assignments shared by all per-segment jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.plans.warehouse.model import Warehouse
from cartloom.sources.store import TableStore

ASSIGNMENTS = "customer_segments"
MEMBERS = "segment_members"
PROFILES = "cluster_profiles"

# A segment is named after the most common macro-region among its customers.
SEGMENT_NAMES = {
    "Sudeste": "Urban Core Buyers",
    "Sul": "Southern Mid-Spend Buyers",
    "Centro-Oeste": "Central High-Value Buyers",
    "Nordeste": "Credit-Reliant Northeast Buyers",
    "Norte": "Remote Northern Premium Buyers",
}
OTHER_SEGMENT_NAME = "Other Buyers"


def segment_name(region: Column) -> Column:
    """Map a segment's most common ``region`` to its display name."""
    name_map = F.create_map(
        *(F.lit(text) for entry in SEGMENT_NAMES.items() for text in entry)
    )
    return F.coalesce(F.try_element_at(name_map, region), F.lit(OTHER_SEGMENT_NAME))


def stored_segments(store: TableStore) -> DataFrame:
    """Read ``customer_id`` and ``segment`` from a published segmentation.

    ``segment`` is the cluster ID, because cluster names may not be unique.
    """
    return store.read(ASSIGNMENTS).select(
        "customer_id", F.col("cluster_id").alias("segment")
    )


def stored_segment_names(store: TableStore) -> DataFrame:
    """Read the ``segment_label`` of each ``segment`` from a published segmentation."""
    profiles = store.read(PROFILES)
    return profiles.selectExpr(
        "string(cluster_id) AS segment", "cluster_label AS segment_label"
    )


def segments_or_regions(
    warehouse: Warehouse, segments: DataFrame | None = None
) -> DataFrame:
    """Return ``customer_id`` and ``segment`` as a string, dropping null segments.

    Falls back to each customer's macro-region if ``segments`` is not provided.
    """
    if segments is None:
        segments = warehouse.customer_regions().withColumnRenamed("region", "segment")
    assignments = segments.select("customer_id", F.col("segment").cast("string"))
    return assignments.where(F.col("segment").isNotNull())
