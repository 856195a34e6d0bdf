"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998).

A source sampled at 1.4 times its size gives every document one copy and a 40% probability of a
second. Independent draws would miss the target by many documents. Instead, pairs of probabilities
exchange mass, preserving their total expected size, until one is 0 or 1. The other is paired again
in a tree reduction that leaves a single fractional probability per source.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.llm.arrays import combine, expand_runs
from cartloom.llm.frames import (
    DUPLICATES_PER_TASK,
    map_groups,
    number_duplicates,
    pack_rows,
    unpack_rows,
)
from cartloom.llm.words import word_count
from cartloom.operators.frames import union_all
from cartloom.operators.ranking import with_row_number
from cartloom.operators.sampling import DEFAULT_SEED, seeded_hash
from cartloom.sources.scratch import materialize, materialize_measured, workspace

# Approximate number of probabilities rounded at each node of the reduction tree.
FAN_IN = 256

# Rows with the same source, size and id form one sampling unit and split its sampled copies.
_GROUP_KEY = ["group", "size", "ticket"]
_UNIT_KEY = ["source_number", "size", "ticket"]
_EXPECTED_COPIES_SCHEMA = (
    "source_number bigint, size bigint, ticket bigint, rows bigint, lane bigint, n_lanes bigint, "
    "expected double"
)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = DEFAULT_SEED,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` columns to each document.

    The budget, ``budget_share`` of the total size, is split across sources in proportion to
    ``weights`` (``source``, ``weight``). Each target is capped at ``max_repeats`` times the source
    size, and the excess is redistributed to the other sources. A source's sampled size is within
    half a document of its target, and copy counts within a source differ by at most one. ``size``
    defaults to the word count.

    A null source is treated as a regular source. Sources without a positive weight get no copies,
    and multiple weights for a source are summed. Null and negative sizes become 0; those documents
    are sampled at their source's rate but do not count toward the target. Duplicate rows are always
    treated as separate documents, and empty input returns no rows. Other columns pass through
    unless they share a name with an added column.
    """
    if budget_share < 0 or max_repeats < 0 or fan_in < 2:
        raise ValueError(
            "the budget and the repeats can't be negative, nor the fan-in under 2"
        )
    size = word_count("text") if size is None else size
    packed_df = pack_rows(
        docs,
        group=F.struct("source"),
        size=F.greatest(size.cast("bigint"), F.lit(0)),
        ticket=seeded_hash(seed, "doc_id"),
    )
    with workspace(docs.sparkSession) as scratch:
        units_df, metrics = materialize_measured(
            packed_df.groupBy(_GROUP_KEY).agg(F.count("*").alias("rows")),
            crowded=F.count_if(F.col("rows") > DUPLICATES_PER_TASK),
        )
        targets_df = materialize(
            _compute_source_targets(units_df, weights, budget_share, max_repeats)
        )
        sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        n_lanes = F.ceil(F.col("n_units") / fan_in)
        expected_df = units_df.join(targets_df, "group").select(
            *_UNIT_KEY,
            "rows",
            F.pmod(F.xxhash64("ticket", "size"), n_lanes).alias("lane"),
            n_lanes.alias("n_lanes"),
            (F.least(sampling_rate, F.lit(max_repeats)) * F.col("rows")).alias(
                "expected"
            ),
        )
        counts_df = _round_hierarchically(expected_df, fan_in).join(
            targets_df, "source_number"
        )
        counts_df = scratch.result(counts_df.drop("source_number", "n_units"))

    is_hot_key = F.col("rows") > DUPLICATES_PER_TASK
    duplicate_index = (
        F.row_number().over(Window.partitionBy(_GROUP_KEY).orderBy("row.doc_id")) - 1
    )
    numbered_df = packed_df.join(counts_df.where(~is_hot_key), _GROUP_KEY).withColumn(
        "repeat", duplicate_index
    )
    if metrics["crowded"]:
        # A join that feeds a window only has its skewed keys split if it is materialized first.
        hot_key_df = number_duplicates(
            packed_df.join(counts_df.where(is_hot_key), _GROUP_KEY), _GROUP_KEY
        )
        numbered_df = materialize(numbered_df).unionByName(hot_key_df)
    copies = F.floor((F.col("drawn") + F.col("repeat")) / F.col("rows")).cast("int")
    return unpack_rows(numbered_df, "size", "source_size", "target", copies=copies)


def sample_mixture(docs: DataFrame, weights: DataFrame, **mix_options) -> DataFrame:
    """Repeat each row of ``docs`` by the copy count from :func:`mix_sources` with ``mix_options``."""
    packed_df = pack_rows(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "source")}
    )
    mixed_df = mix_sources(packed_df, weights, **mix_options)
    return unpack_rows(
        mixed_df.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def cycled_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""
    ranked_df = with_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weights = F.lit([float(weight) for weight in pattern])
    return ranked_df.select(
        "source", weights[(F.col("position") - 1) % len(pattern)].alias("weight")
    )


def _compute_source_targets(
    units_df: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target size by water-filling.

    The size per unit of weight increases until the uncapped sources absorb the remaining budget.
    """
    sizes_df = units_df.groupBy("group").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.count("*").alias("n_units"),
    )
    source_weights_df = weights.where("weight > 0").groupBy(
        F.struct("source").alias("group")
    )
    source_weights_df = source_weights_df.agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources_df, metrics = materialize_measured(
        sizes_df.join(source_weights_df, "group", "left").fillna({"weight": 0.0}),
        size=F.sum("source_size"),
    )
    budget = budget_share * (metrics["size"] or 0)
    weight = F.col("weight")
    cap = F.col("source_size") * max_repeats
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        capped_size, uncapped_weight = sources_df.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_scale = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            break
        scale = next_scale
    return sources_df.select(
        *sizes_df.columns,
        F.least(weight * scale, cap).alias("target"),
        F.monotonically_increasing_id().alias("source_number"),
    )


def _round_hierarchically(expected_df: DataFrame, fan_in: int) -> DataFrame:
    """Round each unit's ``expected`` copies to an integer ``drawn``, one tree level at a time."""
    is_fractional = F.col("expected") != F.floor("expected")
    resolved_dfs = []
    while True:
        rounded_df = map_groups(
            expected_df,
            ["source_number", "lane"],
            _round_within_lanes,
            _EXPECTED_COPIES_SCHEMA,
            ["ticket", "size"],
        )
        rounded_df, metrics = materialize_measured(
            rounded_df, left=F.count_if(is_fractional)
        )
        resolved_dfs.append(rounded_df.where(~is_fractional))
        if not metrics["left"]:
            copy_count = F.col("expected").cast("bigint").alias("drawn")
            return union_all(resolved_dfs).select(*_UNIT_KEY, "rows", copy_count)
        expected_df = rounded_df.where(is_fractional).withColumns(
            {
                "lane": F.floor(F.col("lane") / fan_in),
                "n_lanes": F.ceil(F.col("n_lanes") / fan_in),
            }
        )


def _round_within_lanes(lanes: pa.Table, bounds: np.ndarray) -> pa.Table:
    """Round all but one ``expected`` value in each lane (hash bucket).

    When a source is down to one lane, the remaining value is rounded to the nearest integer.
    """
    sizes = lanes["size"].to_numpy()
    hashes = lanes["ticket"].to_numpy()
    base_copies, probs = np.divmod(lanes["expected"].to_numpy(), 1)
    probs = pivotal_sample(
        probs, np.maximum(sizes, 1e-9), combine(sizes, hashes), np.diff(bounds)
    )
    probs = np.where(lanes["n_lanes"].to_numpy() == 1, np.round(probs), probs)
    return lanes.drop_columns("expected").append_column(
        "expected", pa.array(base_copies + probs)
    )


def pivotal_sample(
    probs: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, group_lengths: np.ndarray
) -> np.ndarray:
    """Round all but one probability in each contiguous group to 0 or 1.

    Preserves the expectation of each probability and the size-weighted sum of each group. The
    random draw for a pair is derived from its two ``hashes``.
    """
    probs, active_indices = probs.copy(), np.arange(len(probs))
    while (group_lengths > 1).any():
        right_positions = np.flatnonzero(expand_runs(group_lengths)[1] % 2)
        left = active_indices[right_positions - 1]
        right = active_indices[right_positions]
        mass = probs * sizes
        headroom = (1 - probs) * sizes
        gain = np.minimum(headroom[left], mass[right])
        loss = np.minimum(mass[left], headroom[right])
        uniform_draw = combine(hashes[left], hashes[right]) / 2.0**64
        transfer = np.where(uniform_draw * (gain + loss) < loss, gain, -loss)
        probs[left] += transfer / sizes[left]
        probs[right] -= transfer / sizes[right]
        np.clip(probs, 0, 1, out=probs)

        rounding_error = np.minimum(probs, 1 - probs)
        resolved_positions = right_positions - (
            rounding_error[left] <= rounding_error[right]
        )
        probs[active_indices[resolved_positions]] = np.round(
            probs[active_indices[resolved_positions]]
        )
        active_indices = np.delete(active_indices, resolved_positions)
        group_lengths = (group_lengths + 1) // 2
    return probs
