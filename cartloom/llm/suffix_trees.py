"""A generalised suffix tree over text segments, partitioned into subtrees that fit in memory.

Suffixes are truncated to the minimum repeat length and encoded as ``DEPTH`` symbols (the
``letter_*`` columns), each the 64-bit hash of a word n-gram. Prefixes with too many suffixes are
extended one symbol at a time until every subtree fits in a single task (Mansour et al., 2011). An
internal node at full depth represents a repeat, and its leaves are the occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.llm.arrays import combine, run_starts, expand_runs, window_hashes
from cartloom.llm.frames import map_groups
from cartloom.llm.words import VERBATIM, Words, iter_text_blocks
from cartloom.operators.frames import get_parallelism

DEPTH = 5
_LETTERS = [f"letter_{level}" for level in range(DEPTH)]
_SUFFIX_SCHEMA = (
    "group int, piece bigint, offset tinyint, repeated boolean, "
    + ", ".join(f"{letter} bigint" for letter in _LETTERS)
)


def find_repeated_suffixes(
    segments: DataFrame, n_suffixes: int, min_words: int, subtree_suffixes: int
) -> DataFrame:
    """Return the ``piece`` id and word ``offset`` of each repeated window of ``min_words`` words.

    ``segments`` has a ``piece`` id, a ``text`` with at most 127 windows, and a ``repeated`` flag set
    if the segment had duplicates. ``n_suffixes`` is the total number of windows across all segments.
    """
    n_groups = max(
        4 * n_suffixes // subtree_suffixes, 8 * get_parallelism(segments.sparkSession)
    )
    plan = PrefixPlan(min_words, n_groups).fitted(segments, subtree_suffixes)
    suffixes = segments.mapInArrow(plan.grouped_suffixes, _SUFFIX_SCHEMA)
    return map_groups(
        suffixes, ["group"], _find_deep_leaves, "piece bigint, offset tinyint"
    )


@dataclass(frozen=True)
class PrefixPlan:
    """A tree partitioning plan; ``crowded[i]`` holds the oversized prefixes of length i + 1 to split.

    First symbols are counted per hash group rather than individually, since nearly all are rare.
    """

    min_words: int
    n_groups: int
    crowded: tuple[np.ndarray, ...] = ()

    def fitted(self, segments: DataFrame, subtree_suffixes: int) -> PrefixPlan:
        """Fit a plan by counting suffixes per prefix, level by level, until none is oversized.

        Each level has fewer oversized prefixes than there are groups.
        """
        plan = self
        for _ in range(DEPTH):
            counts = segments.mapInArrow(
                plan._prefix_counts, "prefix bigint, suffixes bigint"
            )
            sizes = counts.groupBy("prefix").agg(F.sum("suffixes").alias("suffixes"))
            oversized = sizes.where(F.col("suffixes") > subtree_suffixes).toArrow()[
                "prefix"
            ]
            if not len(oversized):
                break
            plan = replace(
                plan, crowded=(*plan.crowded, oversized.to_numpy().view(np.uint64))
            )
        return plan

    def grouped_suffixes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the segments' suffixes, each tagged with the ``group`` that builds its subtree.

        A prefix that is still oversized at full depth is already known to be a repeat. Its suffixes
        don't need to be co-located, so they are spread across all groups to avoid skew.
        """
        for batch in batches:
            for rows, texts in iter_text_blocks(batch["text"]):
                text_idx, offset, symbols = self._spell(texts)
                prefix, at_full_depth = self._descend(symbols)
                segment_ids = batch["piece"][rows].to_numpy()[text_idx]
                repeated = batch["repeated"][rows].to_numpy(zero_copy_only=False)[
                    text_idx
                ]
                if len(self.crowded) == DEPTH:
                    prefix[at_full_depth] = combine(
                        segment_ids[at_full_depth], offset[at_full_depth]
                    )
                    repeated[at_full_depth] = True
                yield pa.record_batch(
                    {
                        "group": (prefix % self.n_groups).astype(np.int32),
                        "piece": segment_ids,
                        "offset": offset.astype(np.int8),
                        "repeated": repeated,
                        **dict(zip(_LETTERS, symbols.view(np.int64), strict=True)),
                    }
                )

    def _prefix_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_prefixes = []
            for _, texts in iter_text_blocks(batch["text"]):
                prefix, active_idx = self._descend(self._spell(texts)[2])
                block_prefixes.append(prefix[active_idx])
            prefixes, counts = np.unique(
                np.concatenate(block_prefixes), return_counts=True
            )
            yield pa.record_batch(
                {"prefix": prefixes.view(np.int64), "suffixes": counts}
            )

    def _spell(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode all suffixes, returning text indices, word offsets and symbols (one row per level)."""
        words = Words(texts, VERBATIM)
        ngram_size = math.ceil(self.min_words / DEPTH)
        text_idx, offset = expand_runs(words.counts - self.min_words + 1)
        ngram_starts = np.minimum(
            np.arange(DEPTH) * ngram_size, self.min_words - ngram_size
        )
        positions = ngram_starts[:, None] + (words.bounds[text_idx] + offset)
        return text_idx, offset, window_hashes(words.hashes(), ngram_size)[positions]

    def _descend(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest prefix that is not known to be oversized.

        Also return the indices of suffixes whose prefix is oversized at every planned level.
        """
        prefix = symbols[0] % self.n_groups
        active_idx = np.arange(len(prefix))
        for level, oversized in enumerate(self.crowded, start=1):
            active_idx = active_idx[np.isin(prefix[active_idx], oversized)]
            if level < DEPTH:
                parent_prefix = prefix if level > 1 else symbols[0]
                prefix[active_idx] = combine(
                    parent_prefix[active_idx], symbols[level, active_idx]
                )
        return prefix, active_idx


def _find_deep_leaves(suffixes: pa.Table, bounds: np.ndarray) -> pa.Table:
    """Build subtrees top-down, pruning single-occurrence branches, and return the remaining leaves."""
    occurrences = 1 + suffixes["repeated"].to_numpy()
    leaves = np.arange(len(suffixes))
    node = expand_runs(np.diff(bounds))[0]
    for name in _LETTERS:
        symbols = suffixes[name].to_numpy()[leaves]
        order = np.lexsort((symbols, node))
        leaves = leaves[order]
        child = np.cumsum(run_starts(node[order], symbols[order]))
        is_internal = np.bincount(child, occurrences[leaves]) > 1
        leaves = leaves[is_internal[child]]
        node = child[is_internal[child]]
    return suffixes.select(["piece", "offset"]).take(np.sort(leaves))
