"""Deterministic hash-based sampling, independent of row order, partitioning and task retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.numbers import decimal_literal
from cartloom.operators.ranking import with_row_number
from cartloom.sources.scratch import materialize

DEFAULT_SEED = 42

# Number of leading hash bits used to assign histogram buckets.
_BUCKET_BITS = 12


def seeded_hash(seed: int | Column, *keys: Column | str) -> Column:
    """Return a pseudo-random 64-bit hash that depends only on ``seed`` and ``keys``."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *keys)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(seeded_hash(seed, *keys), 12) + 0.5) / 2.0**52


def sample_rows(frame: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample ``n`` rows without replacement. Intended for small ``n``."""
    return frame.orderBy(seeded_hash(seed, key), key).limit(n)


def exact_samples(
    frame: DataFrame, key: str, n_samples: int, share: float, seed: int
) -> list[Column]:
    """Return predicates for independent samples of exactly floor(``share`` * n) of n unique keys.

    Each sample contains the keys with the lowest hashes. A histogram of the hashes identifies the
    bucket containing the cutoff, so only that bucket has to be ranked.
    """

    def build_sort_key(sample_id: Column) -> Column:
        key_hash = seeded_hash(seeded_hash(seed, sample_id), key)
        return F.struct(key_hash.alias("ticket"), F.col(key).alias("key"))

    hashed_keys = (
        frame.select(key, F.explode(F.lit(list(range(n_samples)))).alias("sample"))
        .select("sample", build_sort_key(F.col("sample")).alias("entry"))
        .withColumn("bucket", F.shiftright("entry.ticket", 64 - _BUCKET_BITS))
    )
    window = Window.partitionBy("sample")
    n_preceding = F.sum("count").over(window.orderBy("bucket")) - F.col("count")
    n_remaining = (
        F.floor(F.sum("count").over(window) * decimal_literal(share)) - n_preceding
    )
    cutoff_buckets = materialize(
        hashed_keys.groupBy("sample", "bucket")
        .count()
        .withColumn("wanted", n_remaining)
        .where(F.col("wanted").between(1, F.col("count")))
    )
    ranked = with_row_number(
        hashed_keys.join(cutoff_buckets, ["sample", "bucket"]), ["entry"], ["sample"]
    )
    cutoffs = dict(
        ranked.where("position = wanted").select("sample", "entry").collect()
    )

    def is_in_sample(sample_id: int) -> Column:
        if sample_id not in cutoffs:
            return F.lit(False)
        cutoff = (
            F.lit(value).alias(name)
            for name, value in cutoffs[sample_id].asDict().items()
        )
        return build_sort_key(F.lit(sample_id)) <= F.struct(*cutoff)

    return [is_in_sample(sample_id) for sample_id in range(n_samples)]
