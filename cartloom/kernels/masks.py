"""Top-k cosine similarity search over sets, each represented by a bitmask and a size."""

from __future__ import annotations

import numpy as np

_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 2048
_INDEX_BITS = 32
_MAX_INDEX = (1 << _INDEX_BITS) - 1


def top_k_similar(
    query_masks: np.ndarray,
    query_sizes: np.ndarray,
    masks: np.ndarray,
    sizes: np.ndarray,
    k: int,
    tie_decimals: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, candidate) index pairs for each query's top ``k`` overlapping candidates.

    The score is the number of shared bits divided by sqrt(query size * candidate size); ties are
    broken by lowest candidate index. Candidates are batched in descending order of their score
    upper bound, and a query skips batches whose bound is below its current k-th best score.
    """
    query_popcounts, popcounts = (
        np.bitwise_count(m).sum(axis=1) for m in (query_masks, masks)
    )
    candidate_order = np.argsort(-(popcounts / np.sqrt(sizes)), kind="stable")
    batches = np.array_split(candidate_order, -(-len(sizes) // _CANDIDATE_BATCH_SIZE))

    def compute_scores(
        overlaps: np.ndarray, queries: np.ndarray, batch: np.ndarray
    ) -> np.ndarray:
        cosines = overlaps / np.sqrt(
            query_sizes[queries, None].astype(float) * sizes[batch]
        )
        return np.rint(cosines * 10.0**tie_decimals).astype(np.int64)

    top_k = np.zeros((len(query_sizes), k), np.int64)
    for batch in batches:
        all_queries = np.arange(len(top_k))
        max_overlaps = np.minimum(query_popcounts, popcounts[batch].max())[:, None]
        max_scores = compute_scores(
            max_overlaps, all_queries, batch[[sizes[batch].argmin()]]
        )[:, 0]
        active_queries = all_queries[max_scores >= top_k.min(axis=1) >> _INDEX_BITS]
        for start in range(0, len(active_queries), _QUERY_BATCH_SIZE):
            queries = active_queries[start : start + _QUERY_BATCH_SIZE]
            overlaps = np.zeros((len(queries), len(batch)), np.int32)
            for query_word, candidate_word in zip(
                query_masks[queries].T, masks[batch].T, strict=True
            ):
                overlaps += np.bitwise_count(query_word[:, None] & candidate_word)
            keys = (compute_scores(overlaps, queries, batch) << _INDEX_BITS) | (
                _MAX_INDEX - batch
            )
            top_k[queries] = np.partition(
                np.hstack([top_k[queries], keys]), -k, axis=1
            )[:, -k:]
    query_idx, slot = np.nonzero(top_k >> _INDEX_BITS)
    return query_idx, _MAX_INDEX - (top_k[query_idx, slot] & _MAX_INDEX)
