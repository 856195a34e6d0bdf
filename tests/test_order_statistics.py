"""Tests for ranking, quantiles and sampling against NumPy, on data with many partitions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartloom.operators import quantiles, ranking, sampling
from cartloom.operators.frames import create_inline_table
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Disable AQE partition coalescing so small test data stays in multiple partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


def test_row_numbers_and_running_totals_span_partitions(spark):
    rng = np.random.default_rng(1)
    kinds = [None, "hot", "hot", "rare"]
    rows = [(kinds[key % 4], key, int(rng.integers(5))) for key in range(300)]
    df = create_inline_table(
        spark, rows, "kind string, key int, weight int"
    ).repartition(5)
    row_counts = Counter()
    running_totals = Counter()
    expected = []
    for kind, key, weight in sorted(rows, key=lambda row: (-row[2], row[1])):
        row_counts[kind] += 1
        expected.append((key, row_counts[kind], running_totals[kind]))
        running_totals[kind] += weight

    order_by = [F.desc("weight"), "key"]
    joined_df = ranking.with_row_number(df, order_by, ["kind"]).join(
        ranking.running_total(df, "weight", order_by, ["kind"]), "key"
    )
    assert_same_rows(
        collect_sorted_rows(joined_df.select("key", "position", "before")), expected
    )


def test_top_n_per_group_with_two_level_merge(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_FAN_IN", 2)
    df = spark.range(0, 1000, numPartitions=10).selectExpr("id % 2 AS kind", "id")
    top_n_df = ranking.top_n_per_large_group(df, ["kind"], [F.col("id") % 100, "id"], 2)
    assert collect_sorted_rows(top_n_df) == [
        (0, 0, 1),
        (0, 100, 2),
        (1, 1, 1),
        (1, 101, 2),
    ]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0, 1, 4, 5, 8, 9], 5),
        ([*range(50), *range(60, 99)], 49),
        ([2, 2], 2),
        ([], None),
    ],
)
def test_value_below_widest_gap(spark, values, expected):
    df = create_inline_table(spark, [(value,) for value in values], "value double")
    assert ranking.value_below_widest_gap(df, "value") == expected


@pytest.mark.parametrize("values_per_task", [quantiles.MAX_VALUES_PER_TASK, 0])
def test_quantiles_are_exact_on_skewed_data(spark, monkeypatch, values_per_task):
    monkeypatch.setattr(quantiles, "MAX_VALUES_PER_TASK", values_per_task)
    rng = np.random.default_rng(2)
    groups = {
        "smooth": rng.lognormal(size=30_000),
        "hot": np.concatenate([rng.normal(size=9_000), np.zeros(4_502)]),
        "gapped": np.repeat([1.0, 100.0], 5_000),
        None: np.array([3.0, 4.0]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_inline_table(spark, rows, "name string, value double").repartition(6)
    expected = [
        (
            name,
            len(x),
            x.mean(),
            x.std(ddof=1),
            *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, x in groups.items()
    ]
    assert_same_rows(
        collect_sorted_rows(quantiles.summarize_by_group(df, ["name"])), expected
    )


def test_histogram_assigns_constant_values_to_middle_bin(spark):
    df = create_inline_table(spark, [("x", 3.0)] * 4, "name string, value double")
    bins_df = quantiles.histograms(df, ["name"], 2).select(
        "bin", "lower_edge", "upper_edge", "n"
    )
    assert collect_sorted_rows(bins_df) == [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 4)]


def test_samples_have_exact_size_and_are_independent_and_deterministic(spark):
    keys_df = spark.range(10_001).selectExpr("string(id) AS key")

    def collect_sample_masks(df):
        predicates = sampling.exact_samples(df, "key", 3, 0.8, seed=42)
        return np.array(keys_df.select(*predicates).collect())

    masks = collect_sample_masks(keys_df)
    assert masks.sum(axis=0).tolist() == [8000] * 3
    assert abs((masks[:, 0] & masks[:, 1]).sum() - 6400) < 100
    assert abs(masks[:2500, 2].sum() - 2000) < 100
    assert (
        collect_sample_masks(keys_df.repartition(3).sortWithinPartitions(F.desc("key")))
        == masks
    ).all()


def test_sample_of_single_key_is_empty(spark):
    keys_df = spark.range(1)
    assert keys_df.where(
        sampling.exact_samples(keys_df, "id", 1, 0.8, seed=1)[0]
    ).isEmpty()
