"""Test that shuffle optimizations leave recommendation lists and cards unchanged."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest

from cartloom.operators import recommend, sieve
from cartloom.operators.baskets import Baskets
from cartloom.operators.frames import create_inline_table
from cartloom.operators.skew import split_skewed_join
from cartloom.plans.definitions import definition_sql
from cartloom.plans.mining import segments
from cartloom.plans.mining.miner import Miner
from cartloom.plans.recommendation.components import (
    EVALUATED_USERS,
    RecommenderComponents,
)
from cartloom.plans.recommendation.history import PurchaseHistory
from cartloom.plans.warehouse.model import open_warehouse
from cartloom.session import temporary_defaults
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize(("room", "n_moved"), [(0, 20), (2, 4), (9, 0)])
def test_skewed_join_shuffles_only_rare_keys(spark, monkeypatch, room, n_moved):
    monkeypatch.setattr("cartloom.operators.skew.MAX_BROADCAST_KEYS", room)
    keys = [*"aaaaaaaa", *"xxxxxxxx", "b", "c", "y", None]
    names = {"a": "A", "b": "B", "c": None}
    skewed_df = create_inline_table(spark, enumerate(keys), "n int, key string")
    lookup_df = create_inline_table(spark, names.items(), "key string, name string")
    unshuffled, shuffled = (
        df.collect() for df in split_skewed_join(skewed_df, lookup_df, "key")
    )
    assert len(shuffled) == n_moved
    actual = sorted(unshuffled + shuffled, key=lambda row: row.n)
    assert actual == [(key, n, names.get(key)) for n, key in enumerate(keys)]


@pytest.fixture(scope="module")
def history(spark, data_root):
    return PurchaseHistory(open_warehouse(spark, str(data_root / "sf0.001")))


def test_blocks_are_sized_by_audience_purchase_count(history, monkeypatch):
    member_counts = []

    def fake_by_similarity(purchases_df, neighbors_df, basket_stats, k):
        member_counts.append(basket_stats.n_members)
        return purchases_df

    monkeypatch.setattr(recommend, "HOLDINGS_PER_BLOCK", 1)
    monkeypatch.setattr(recommend, "by_similarity", fake_by_similarity)
    purchases_df = RecommenderComponents(history, audience=EVALUATED_USERS).item_cf
    assert member_counts == [purchases_df.count()]


def test_neighbor_lists_need_no_shuffle_after_ranking(history, monkeypatch, capsys):
    monkeypatch.setattr(
        "cartloom.plans.recommendation.components.materialize", lambda df: df
    )
    RecommenderComponents(history).buyer_neighbors(3).explain()
    plan_after_ranking, window_node, _ = capsys.readouterr().out.partition("Window")
    assert window_node
    assert "Exchange" not in plan_after_ranking


@pytest.mark.parametrize("n_broadcast", [4, 12])
def test_hot_neighbor_lists_are_not_shuffled(spark, monkeypatch, n_broadcast):
    rng = np.random.default_rng(0)
    request_counts = []
    original_fan_out = recommend.fan_out

    def sample_items(n):
        return [f"p{item}" for item in rng.choice(12, n, replace=False)]

    def spy_fan_out(requests_df, *args, **kwargs):
        request_counts.append(requests_df.select("source").distinct().count())
        return original_fan_out(requests_df, *args, **kwargs)

    rows = [
        (user, item, item) for user in range(200) for item in sample_items(1 + user % 4)
    ]
    neighbor_lists = [
        (source, [(item, rng.integers(1, 5) / 4) for item in sample_items(6)])
        for source in sample_items(12)
    ]
    purchases_df = create_inline_table(
        spark, rows, "user int, item string, source string"
    )
    schema = "source string, entries array<struct<item: string, score: double>>"
    neighbors_df = create_inline_table(spark, neighbor_lists, schema)
    basket_stats = Baskets.of(purchases_df, "user", "item").census
    monkeypatch.setattr(recommend, "fan_out", spy_fan_out)
    expected = dict(
        recommend.by_similarity(purchases_df, neighbors_df, basket_stats, 3).collect()
    )

    monkeypatch.setattr(recommend, "HOLDINGS_PER_BLOCK", 50)
    monkeypatch.setitem(vars(recommend), "BROADCAST_LISTS", n_broadcast)
    assert (
        dict(
            recommend.by_similarity(
                purchases_df, neighbors_df, basket_stats, 3
            ).collect()
        )
        == expected
    )
    # Each run calls fan_out twice: for the blocks, then for oversized baskets (none here).
    assert request_counts == [12, 0, 12 - n_broadcast, 0]


@pytest.mark.parametrize(("n_words", "most"), [(1, 2000), (sieve.SIEVE_WORDS, 105)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, n_words, most
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", n_words)
    keys_df = create_inline_table(
        spark, [(None,), *((n,) for n in range(0, 2000, 20))], "key int"
    )
    matched_ids = [
        row.id
        for row in sieve.apply_bloom_filter(spark.range(2000), "id", keys_df).collect()
    ]
    assert set(range(0, 2000, 20)) <= set(matched_ids)
    assert len(matched_ids) == len(set(matched_ids)) <= most


def test_users_whose_last_product_has_no_rule_are_not_joined(
    spark, history, monkeypatch
):
    users = RecommenderComponents(history).users.collect()
    item = users[0].last_item
    rules_df = create_inline_table(spark, [(item,)], "query_item string")
    upstream_outputs = SimpleNamespace(segments=None, segment_rules=lambda: rules_df)
    monkeypatch.setattr(
        RecommenderComponents, "_following", lambda _, joined_df, *args: joined_df
    )
    joined_rows = RecommenderComponents(
        history, upstream_outputs
    ).segment_rules.collect()
    assert {row.user for row in joined_rows} == {
        row.user for row in users if row.last_item == item
    }


def test_evaluation_profiles_only_returning_users(history):
    uncached_history = PurchaseHistory(history.warehouse)
    components = RecommenderComponents(uncached_history, audience=EVALUATED_USERS)
    actual = collect_sorted_rows(components.users)
    assert actual and actual == collect_sorted_rows(
        history.users.where(EVALUATED_USERS)
    )
    assert "users" not in vars(uncached_history)
    assert components.served.users.count() == len(actual)


def test_lifetime_rules_reuse_materialized_purchases(history, monkeypatch):
    mined_dfs = []
    original_with_frequent_items = Baskets.with_frequent_items

    def spy_with_frequent_items(baskets, *args):
        mined_dfs.append(baskets.members)
        return original_with_frequent_items(baskets, *args)

    monkeypatch.setattr(Baskets, "with_frequent_items", spy_with_frequent_items)
    assert RecommenderComponents(history).lifetime_rules.columns == ["user", "entries"]
    assert collect_sorted_rows(mined_dfs[0]) == collect_sorted_rows(
        Miner(history.before_cutoff()).lifetime_baskets().members
    )
    assert set(mined_dfs[0].inputFiles()) == set(history.purchases.inputFiles())


def test_segment_baskets_are_deduplicated_without_extra_shuffle(
    spark, awkward, monkeypatch, capsys
):
    monkeypatch.setattr(segments, "materialize", lambda df: df)
    members_df = (
        segments.SegmentMiner(Miner.at(spark, awkward)).pooled().product_baskets.members
    )
    with temporary_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        members_df.explain()
    plan_after_join, join_node, _ = capsys.readouterr().out.partition("SortMergeJoin")
    assert join_node and "Exchange" not in plan_after_join
    assert collect_sorted_rows(members_df) == collect_sorted_rows(
        Miner.at(spark, awkward).product_baskets.members
    )


def test_only_requested_products_get_neighbor_lists(spark, history):
    components = RecommenderComponents(history)
    all_neighbors = dict(components.buyer_neighbors(3).collect())
    sources = sorted(all_neighbors)[::10]
    sources_df = create_inline_table(
        spark, [(source,) for source in sources], "source string"
    )
    assert dict(components.buyer_neighbors(3, sources_df).collect()) == {
        s: all_neighbors[s] for s in sources
    }
