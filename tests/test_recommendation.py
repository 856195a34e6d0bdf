"""Tests for approximate recommendation outputs and users with large purchase histories."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cartloom.operators import recommend
from cartloom.operators.baskets import Baskets
from cartloom.operators.frames import create_inline_table
from cartloom.plans.definitions import definition_sql
from cartloom.plans.recommendation import catalogue
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


@pytest.mark.parametrize("shelf", [[], ["shelf"]])
def test_users_who_own_top_items_still_get_full_recommendation_lists(spark, shelf):
    user_items = {
        "new": set(),
        "casual": {0},
        "collector": set(range(30)) - {8},
        "completist": set(range(40)),
    }
    purchases = [(user, item) for user, items in user_items.items() for item in items]
    scores = [(item % 2, item, float(20 - item // 3)) for item in range(40)]
    candidates_df = create_inline_table(
        spark, scores, "shelf int, item int, score double"
    )
    actual_df = recommend.recommend_unowned_items(
        create_inline_table(
            spark, [(user, 0) for user in user_items], "user string, shelf int"
        ),
        create_inline_table(spark, purchases, "user string, item int"),
        candidates_df.select(*shelf, "item", "score"),
        k=3,
        shelf=shelf,
        margin=2,
    )
    candidates = range(0, 40, 2 if shelf else 1)
    expected = {
        user: [item for item in candidates if item not in user_items[user]][:3]
        for user in user_items
    }
    assert dict(actual_df.select("user", "entries.item").collect()) == expected


def test_sampled_similarities_are_within_tolerance(spark):
    rng = np.random.default_rng(4)
    draws = rng.random(30_000)
    intervals = {
        "hot": (0, 1),
        "half": (0, 0.5),
        "tenth": (0.45, 0.555),
        "rare": (0.5, 0.52),
    }
    buyers = {
        item: (low <= draws) & (draws < high) for item, (low, high) in intervals.items()
    }
    rows = [
        (int(user), item)
        for item, mask in buyers.items()
        for user in np.flatnonzero(mask)
    ]
    baskets = Baskets.of(
        create_inline_table(spark, rows, "user int, item string"), "user", "item"
    )
    actual = {
        (a, b): estimate
        for a, b, estimate in catalogue.similar_pairs(baskets).collect()
    }
    assert actual.keys() == {("half", "hot"), ("hot", "tenth"), ("rare", "tenth")}
    for (a, b), estimate in actual.items():
        expected = (buyers[a] & buyers[b]).sum() / math.sqrt(
            buyers[a].sum() * buyers[b].sum()
        )
        assert estimate == pytest.approx(expected, abs=0.05)


def test_similarities_are_exact_for_low_frequency_products(spark, awkward):
    reference_rows = run_sql(awkward, definition_sql("item_similarities"))[1]
    expected = [
        (a, b, cosine) for a, b, _, cosine in reference_rows if a < b and cosine >= 0.3
    ]
    assert_same_rows(
        collect_sorted_rows(catalogue.approx_item_neighbors(spark, awkward)), expected
    )


def test_approx_price_buckets_are_ordered_and_balanced(spark, data_root):
    products = catalogue.approx_price_buckets(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    bucket_stats = products.groupby("price_bucket")["avg_price"].agg(
        ["min", "max", "size"]
    )
    assert (
        bucket_stats["max"].to_numpy()[:-1] < bucket_stats["min"].to_numpy()[1:]
    ).all()
    cumulative_fractions = bucket_stats["size"].cumsum().to_numpy() / len(products)
    assert cumulative_fractions == pytest.approx([0.2, 0.4, 0.6, 0.8, 1], abs=0.01)
