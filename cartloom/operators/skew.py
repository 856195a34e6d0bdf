"""Joins for skewed data, where a hot key has many rows that may each match many others.

Adaptive query execution (AQE) detects skew by input size, so it misses joins with high fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.operators.frames import repartition_across_cluster
from cartloom.sources.scratch import materialize, materialize_counted

ROWS_PER_SALT = 256
MAX_BROADCAST_KEYS = 500_000


def salt_join_inputs(
    many: DataFrame, matches: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Add a 0-based salt column, ``copy``, to both sides for use as an extra join key.

    Each key's rows in ``many`` are spread over a number of salts proportional to their count. Its
    rows in ``matches`` appear once per salt, so only hot keys are replicated.
    """
    keys = list(keys)
    salt_counts = many.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("copies")
    )
    hot_keys = materialize(salt_counts.where("copies > 1"))
    n_salts = F.coalesce("copies", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*many.columns), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted = many.join(hot_keys, keys, "left").withColumn("copy", row_salt)
    replicated = matches.join(hot_keys, keys, "left").withColumn("copy", all_salts)
    return salted.drop("copies"), replicated.drop("copies")


def fan_out(
    many: DataFrame,
    matches: DataFrame,
    keys: Sequence[str],
    most_per_key: int | None = None,
) -> DataFrame:
    """Inner join on ``keys``, salting hot keys to spread the output evenly across tasks.

    Salting is skipped if ``most_per_key``, an upper bound on the rows per key in ``many``, is at
    most :data:`ROWS_PER_SALT`.
    """
    keys = list(keys)
    if most_per_key is None or most_per_key > ROWS_PER_SALT:
        many, matches = salt_join_inputs(many, matches, keys, ROWS_PER_SALT)
        keys.append("copy")
    return (
        repartition_across_cluster(many, *keys)
        .join(repartition_across_cluster(matches, *keys).hint("merge"), keys)
        .drop("copy")
    )


def split_skewed_join(
    many: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Left join ``many`` to ``lookup``, returning the broadcast and shuffled parts separately.

    ``lookup`` must have one narrow row per ``key``. The first part uses a broadcast join for the
    most frequent keys, up to :data:`MAX_BROADCAST_KEYS`, so it preserves partitioning and row
    order. Only the second part is shuffled.
    """
    lookup, n_keys = materialize_counted(lookup)
    if n_keys <= MAX_BROADCAST_KEYS:
        joined = many.join(F.broadcast(lookup), key, "left")
        return joined, joined.limit(0)

    frequency_bucket = F.floor(4 * F.log2(F.count("*"))).alias("level")
    key_buckets = materialize(many.groupBy(key).agg(frequency_bucket))
    remaining_capacity = MAX_BROADCAST_KEYS
    hot_buckets = []
    for bucket, bucket_size in sorted(
        key_buckets.groupBy("level").count().collect(), reverse=True
    ):
        if bucket_size <= remaining_capacity:
            remaining_capacity -= bucket_size
            hot_buckets.append(bucket)
    hot_keys = key_buckets.where(F.col("level").isin(hot_buckets)).select(key)
    hot_lookup = materialize(hot_keys.join(lookup, key, "left"))
    remaining_rows = many.join(F.broadcast(hot_lookup.select(key)), key, "left_anti")
    return many.join(F.broadcast(hot_lookup), key), remaining_rows.join(
        lookup, key, "left"
    )
