"""Tests for pair counts, neighbours and itemsets against brute force, across basket sizes."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import chain, combinations

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from cartloom.operators import cooccurrence, itemsets, rules
from cartloom.operators.baskets import Baskets
from cartloom.operators.frames import create_inline_table
from tests.comparing import assert_same_rows, collect_sorted_rows


def random_baskets(seed: int) -> list[list[str]]:
    """Generate many small baskets with a hot item, plus a few wide, overlapping baskets."""
    rng = random.Random(seed)
    items = [f"i{index:02}" for index in range(60)]
    small_baskets = [
        rng.sample(items[:40], rng.randint(1, 3)) + items[: n % 2] for n in range(80)
    ]
    return small_baskets + [rng.sample(items, size) for size in (55, 40, 30, 20, 12)]


def make_baskets(spark, transactions, wide=512):
    rows = [
        (index, item)
        for index, basket in enumerate(transactions)
        for item in [*basket, None]
    ]
    items_df = create_inline_table(spark, rows, "basket int, item string")
    return Baskets.of(items_df, "basket", "item", wide=wide)


def count_subsets(transactions, size):
    subsets = (combinations(sorted(set(basket)), size) for basket in transactions)
    return Counter(chain.from_iterable(subsets))


@pytest.fixture(params=["ordinary", "giants", "giants and tiles"])
def wide(request, monkeypatch):
    """Return a basket size threshold that exercises each code path for wide baskets."""
    if request.param == "giants and tiles":
        monkeypatch.setattr(cooccurrence, "MAX_GIANTS", 2)
    return 512 if request.param == "ordinary" else 6


def test_count_pairs_filters_by_threshold(spark, wide):
    transactions = random_baskets(1)
    baskets = make_baskets(spark, transactions, wide)
    actual_df = cooccurrence.count_pairs(baskets, lambda pair: pair.n_both >= 2)
    item_counts = count_subsets(transactions, 1)
    expected = [
        (a, b, item_counts[a,], item_counts[b,], n, len(transactions))
        for (a, b), n in count_subsets(transactions, 2).items()
        if n >= 2
    ]
    assert_same_rows(collect_sorted_rows(actual_df.drop("scope")), expected)


def nearest_by_cosine(transactions, k):
    item_counts = count_subsets(transactions, 1)
    neighbors = defaultdict(list)
    for (a, b), n in count_subsets(transactions, 2).items():
        similarity = n / math.sqrt(item_counts[a,] * item_counts[b,])
        neighbors[a].append((-round(similarity, 9), b, n, similarity))
        neighbors[b].append((-round(similarity, 9), a, n, similarity))
    return [
        (item, *neighbor[1:], rank)
        for item, candidates in neighbors.items()
        for rank, neighbor in enumerate(sorted(candidates)[:k], start=1)
    ]


def test_cosine_neighbors(spark, wide):
    transactions = random_baskets(2)
    actual_df = cooccurrence.cosine_neighbors(
        make_baskets(spark, transactions, wide), 4
    )
    assert_same_rows(
        collect_sorted_rows(actual_df.drop("scope")), nearest_by_cosine(transactions, 4)
    )


@pytest.mark.parametrize("n_giants", [16, 100])
def test_cosine_neighbors_with_baskets_containing_half_the_catalogue(
    spark, monkeypatch, n_giants
):
    monkeypatch.setattr(cooccurrence, "CANDIDATES_PER_BLOCK", 120)
    rng = random.Random(n_giants)
    items = [f"i{index:02}" for index in range(200)]
    transactions = random_baskets(7) + [rng.sample(items, 100) for _ in range(n_giants)]
    actual_df = cooccurrence.cosine_neighbors(
        make_baskets(spark, transactions, wide=60), 5
    )
    assert_same_rows(
        collect_sorted_rows(actual_df.drop("scope")), nearest_by_cosine(transactions, 5)
    )


def test_full_catalogue_basket_is_not_exploded_into_pairs(spark):
    """Enumerating this basket's 1.25 billion pairs would take far too long for a test run."""
    items_df = spark.range(50_000).selectExpr("0 AS basket", "id AS item")
    baskets = Baskets.of(
        items_df.union(spark.range(7, 9).selectExpr("1", "id")), "basket", "item"
    )
    neighbor_counts_df = (
        cooccurrence.cosine_neighbors(baskets, 1).groupBy("neighbor").count()
    )
    assert dict(neighbor_counts_df.collect()) == {0: 49_997, 1: 1, 7: 1, 8: 1}


def test_top_weighted_pairs_include_non_seed_items(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "SEED_ITEMS", 4)
    transactions = [*random_baskets(3), ["x"] * 2 + ["y"] * 3, ["z"] * 40]
    weights = Counter(
        (a, b)
        for basket in transactions
        for a, b in combinations(sorted(basket), 2)
        if a != b
    )
    top_pairs = sorted(weights, key=lambda pair: (-weights[pair], pair))[:12]
    rows = [
        (index, item) for index, basket in enumerate(transactions) for item in basket
    ]
    actual_df = cooccurrence.top_weighted_pairs(
        create_inline_table(spark, rows, "b int, i string"), "b", "i", 12
    )
    expected = [
        (rank, *pair, weights[pair]) for rank, pair in enumerate(top_pairs, start=1)
    ]
    assert_same_rows(collect_sorted_rows(actual_df), expected)


@pytest.mark.parametrize("widest", [512, 6])
@pytest.mark.parametrize("miner", itemsets.PAIR_MINERS)
def test_each_miner_finds_frequent_pairs(spark, monkeypatch, miner, widest):
    monkeypatch.setattr(itemsets, "BASKETS_PER_BLOCK", 70)
    transactions = random_baskets(4) + random_baskets(5)[:15]
    actual_df = itemsets.PAIR_MINERS[miner](
        make_baskets(spark, transactions, widest), 0.04
    )
    expected = [
        (*pair, n) for pair, n in count_subsets(transactions, 2).items() if n >= 4
    ]
    assert_same_rows(
        collect_sorted_rows(actual_df.select("item_a", "item_b", "n_both")), expected
    )


@pytest.mark.parametrize(
    ("vocabulary", "widest"), [("open", 512), ("open", 3), ("known to be small", 512)]
)
def test_itemsets_of_any_length_match_spark_fpgrowth(spark, vocabulary, widest):
    rng = random.Random(6)
    transactions = [rng.sample("abcdefghij", rng.randint(1, 5)) for _ in range(45)]
    transactions += [list("abcde")] * 5
    baskets = make_baskets(spark, transactions, widest)
    if vocabulary != "open":
        baskets = baskets.with_frequent_items(1)
    actual_df = itemsets.frequent_itemsets(baskets, 0.1).select("items", "n")
    transactions_df = create_inline_table(
        spark, [(basket,) for basket in transactions], "items array<string>"
    )
    expected_df = FPGrowth(minSupport=0.099).fit(transactions_df).freqItemsets
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        expected_df.select(F.sort_array("items"), "freq")
    )


def test_rule_metrics_at_full_confidence(spark):
    pairs_df = create_inline_table(
        spark,
        [("all", "rare", "everywhere", 2, 10, 2, 10)],
        "scope string, item_a string, item_b string, n_a int, n_b int, n_both int, n_baskets int",
    )
    (rule,) = rules.pair_rules(pairs_df, 0.5).select(*rules.all_measures()).collect()
    assert rule[:7] == ("rare", "everywhere", 0.2, 1.0, 0.2, 1.0, 1.0)
    assert (rule.conviction, rule.certainty, rule.zhangs_metric) == (None, 0, 0)
    assert (rule.jaccard, rule.kulczynski) == pytest.approx((0.2, 0.6))
