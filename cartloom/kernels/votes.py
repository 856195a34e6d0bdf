"""Top-k items per user from one block of a sparse user-item by item-neighbor matrix product."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartloom.kernels.arrays import as_list_array

# Aggregate scores for this many users at a time so the working set fits in the CPU cache.
_USER_BATCH_SIZE = 256


def top_k_per_user(
    purchases: pa.Table, neighbors: pa.Table, k: int, tie_decimals: int
) -> pa.Table:
    """Return each ``user``'s top ``k`` ``entries`` by summed score, excluding purchased items.

    ``purchases`` has one (``user``, ``item``, ``source``) row per purchased item. ``neighbors``
    maps each ``source`` to ``entries`` of ``item`` and positive ``score``. Ties are broken by
    ascending item.
    """
    item_ids, similarities = pc.list_flatten(neighbors["entries"]).flatten()
    list_sizes = np.append(pc.list_value_length(neighbors["entries"]).to_numpy(), 0)
    items = pc.unique(item_ids).sort()
    users = pc.unique(purchases["user"])
    user_idx = _encode_values(purchases["user"], users)
    item_idx = _encode_values(purchases["item"], items)
    neighbor_idx, similarities, width = (
        _encode_values(item_ids, items),
        similarities.to_numpy(),
        len(items) + 1,
    )
    list_idx = np.repeat(np.arange(len(list_sizes)), list_sizes)
    neighbor_order = np.lexsort(
        (neighbor_idx, -similarities.round(tie_decimals), list_idx)
    )
    neighbor_idx, similarities = (
        neighbor_idx[neighbor_order],
        similarities[neighbor_order],
    )

    # Find each purchase's slice of neighbors. Users with one purchase only need the top k + 1.
    source_idx = _encode_values(
        purchases["source"], neighbors["source"].combine_chunks()
    )
    starts = _starts(list_sizes)[source_idx]
    sizes = np.minimum(
        list_sizes[source_idx],
        np.where(np.bincount(user_idx)[user_idx] == 1, k + 1, width),
    )

    def score_batch(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k keys and scores for each user in a batch of purchase rows.

        Keys are encoded as user * width + item. Purchased items score -inf to exclude them.
        """
        rows = np.repeat(starts[batch], sizes[batch]) + _positions_in_runs(sizes[batch])
        candidate_keys = (
            np.repeat(user_idx[batch] * width, sizes[batch]) + neighbor_idx[rows]
        )
        keys, inverse = np.unique(
            np.append(candidate_keys, user_idx[batch] * width + item_idx[batch]),
            return_inverse=True,
        )
        totals = np.bincount(
            inverse, np.append(similarities[rows], [-np.inf] * len(batch))
        )
        keys = keys[totals > 0]
        totals = totals[totals > 0].astype(float)
        key_users = keys // width
        quantized = np.rint(totals * 10.0**tie_decimals).astype(np.int64)
        order = np.argsort(
            key_users * (quantized.max(initial=0) + 1) - quantized, kind="stable"
        )
        top_k = order[
            _positions_in_runs(np.unique(key_users, return_counts=True)[1]) < k
        ]
        return keys[top_k], totals[top_k]

    user_order = np.argsort(user_idx)
    splits = np.searchsorted(
        user_idx[user_order], np.arange(0, len(users), _USER_BATCH_SIZE)[1:]
    )
    keys, scores = map(
        np.concatenate,
        zip(*map(score_batch, np.split(user_order, splits)), strict=True),
    )
    lengths = np.bincount(keys // width, minlength=len(users))
    entries = pa.StructArray.from_arrays(
        [items.take(keys % width), scores], ["item", "score"]
    )
    return pa.table({"user": users, "entries": as_list_array(entries, lengths)}).filter(
        lengths > 0
    )


def _encode_values(values: pa.ChunkedArray, vocabulary: pa.Array) -> np.ndarray:
    """Return each value's index in ``vocabulary``, or ``len(vocabulary)`` if it is missing."""
    return (
        pc.index_in(values, vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
        .astype(np.int64)
    )


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within consecutive runs of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(_starts(sizes), sizes)
