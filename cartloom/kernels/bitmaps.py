"""Item co-occurrence counts for one block of baskets, computed by bitmap intersection."""

from __future__ import annotations

import numpy as np
import pandas as pd


def intersect(block: pd.DataFrame) -> pd.DataFrame:
    """Count the baskets shared by each co-occurring pair of items.

    ``block`` holds the distinct (``basket``, ``item``) rows of one ``scope``. The result has
    columns ``scope``, ``x``, ``y`` and ``count``.
    """
    item_idx, items = pd.factorize(block["item"])
    basket_idx, baskets = pd.factorize(block["basket"])
    bitmaps = np.zeros((len(items), len(baskets) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (item_idx, basket_idx // 64),
        np.uint64(1) << (basket_idx % 64).astype(np.uint64),
    )

    pair_counts = []
    for i, bitmap in enumerate(bitmaps):
        nonzero_words = np.flatnonzero(bitmap)
        intersections = bitmaps[:i, nonzero_words] & bitmap[nonzero_words]
        overlaps = np.bitwise_count(intersections).sum(axis=1, dtype=np.int64)
        other_idx = np.flatnonzero(overlaps)
        pair_counts.append((np.full(len(other_idx), i), other_idx, overlaps[other_idx]))
    x, y, count = map(np.concatenate, zip(*pair_counts, strict=True))
    return pd.DataFrame(
        {"scope": block["scope"].iat[0], "x": items[x], "y": items[y], "count": count}
    )
