"""Property tests for executor-side kernels, using generated blocks with many tied scores."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartloom.kernels import masks, votes

property_test_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=40
)
seeds = st.integers(0, 10_000)


@property_test_settings
@given(
    st.sets(st.tuples(st.sampled_from("uvw"), st.sampled_from("abcdef"))),
    st.dictionaries(st.sampled_from("abcde"), st.permutations("bcdefg")),
)
def test_top_k_per_user_matches_brute_force(purchases, neighbors):
    scored_neighbors = {
        source: [
            {"item": item, "score": 1 / (1 + rank // 2)}
            for rank, item in enumerate(items)
        ]
        for source, items in neighbors.items()
    }
    expected = {}
    for user in "uvw":
        totals = Counter()
        for source, entries in scored_neighbors.items():
            for entry in entries:
                if (user, source) in purchases and (
                    user,
                    entry["item"],
                ) not in purchases:
                    totals[entry["item"]] += entry["score"]
        ranked = sorted((-round(total, 9), item) for item, total in totals.items())
        if ranked:
            expected[user] = [item for _, item in ranked[:2]]

    string_type = pa.string()
    entries = pa.list_(pa.struct({"item": string_type, "score": pa.float64()}))
    users, items = (
        pa.array([pair[i] for pair in sorted(purchases)], string_type) for i in (0, 1)
    )
    purchases_table = pa.table({"user": users, "item": items, "source": items})
    neighbors_table = pa.table(
        {
            "source": pa.array(list(scored_neighbors), string_type),
            "entries": pa.array(scored_neighbors.values(), entries),
        }
    )
    actual = votes.top_k_per_user(
        purchases_table, neighbors_table, k=2, tie_decimals=9
    ).to_pylist()
    assert {
        row["user"]: [entry["item"] for entry in row["entries"]] for row in actual
    } == expected


def test_top_k_similar_is_exact_with_chunk_pruning():
    rng = np.random.default_rng(0)
    bitmasks = rng.integers(1, 256, (7000, 2)).astype(np.uint64)
    sizes = np.bitwise_count(bitmasks).sum(axis=1).astype(int) + rng.integers(
        0, 60, len(bitmasks)
    )
    actual = masks.top_k_similar(bitmasks[:300], sizes[:300], bitmasks, sizes, 3, 9)
    intersection_sizes = np.bitwise_count(bitmasks[:300, None] & bitmasks).sum(axis=2)
    scores = (intersection_sizes / np.sqrt(np.outer(sizes[:300], sizes))).round(9)
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :3]
    assert set(zip(*actual, strict=True)) == {
        (row, col) for row in range(300) for col in top_k[row]
    }
