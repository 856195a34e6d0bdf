"""Tests for hypothesis test statistics against hand-calculated examples."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest

from cartloom.operators import hypothesis
from cartloom.operators.frames import create_inline_table

CONTINGENCY_SCHEMA = "label_a string, label_b string, count bigint"


@pytest.mark.parametrize(
    ("cells", "statistic", "dof"),
    [
        ([("a", "x", 10), ("a", "y", 10), ("b", "y", 10), ("b", "z", 10)], 20.0, 2),
        ([("a", "x", 10), ("b", "y", 10)], 16.2, 1),
        ([("a", "x", 5), ("a", "y", 5), ("b", "x", 5), ("b", "y", 6)], 0.0, 1),
        ([("a", "x", 5), ("a", "y", 5)], None, None),
        ([], None, None),
    ],
)
def test_chi_square(spark, cells, statistic, dof):
    contingency_df = create_inline_table(spark, cells, CONTINGENCY_SCHEMA)
    (result,) = hypothesis.chi_square_independence(
        contingency_df, *contingency_df.columns
    ).collect()
    assert (result.chi_square, result.dof) == pytest.approx((statistic, dof))
    assert (result.p_value is None) == (dof is None)


def test_kruskal_wallis_skips_untestable_groups(spark):
    rows = [("apart", "ab"[value // 3], value) for value in range(6)]
    rows += [
        ("tied", "a", 1.0),
        ("tied", "b", 1 + 1e-12),
        ("alone", "a", 1),
        ("alone", "a", 2),
    ]
    df = create_inline_table(spark, rows, "name string, side string, value double")
    (result,) = hypothesis.kruskal_wallis(df, ["name"], "side").collect()
    assert (result.name, result.h_statistic) == ("apart", pytest.approx(27 / 7))
    assert result.eta_squared == pytest.approx(5 / 7)


def test_signed_ranks_with_zeros_and_ties(spark):
    rows = [
        ("mixed", 0, 4),
        ("mixed", 1, 2),
        ("mixed", -1, 1),
        ("mixed", 3, 1),
        ("equal", 0, 5),
    ]
    counts_df = create_inline_table(
        spark, rows, "name string, difference int, count bigint"
    )
    equal, mixed = sorted(hypothesis.signed_rank_tests(counts_df, ["name"]).collect())
    assert (equal.n_nonzero, equal.w_statistic, equal.wilcoxon_p) == (0, 0, 1)
    assert (mixed.n_pairs, mixed.mean_diff, mixed.cliffs_delta) == (8, 0.5, 0.25)
    assert (mixed.w_statistic, mixed.rank_biserial) == (2, 0.6)
    assert mixed.wilcoxon_p == pytest.approx(math.erfc(3 / math.sqrt(14)))


def test_large_sample_bootstrap_is_deterministic_and_approximately_normal(spark):
    n = 10**10
    rows = [("coin", 0, n // 2), ("coin", 1, n // 2)]
    counts_df = create_inline_table(
        spark, rows, "name string, difference int, count bigint"
    )
    first, second = (
        hypothesis.bootstrap_intervals(counts_df, ["name"], 7).first() for _ in "12"
    )
    std_error = 0.5 / math.sqrt(n)
    assert first == second
    normal_interval = 0.5 - 1.96 * std_error, 0.5 + 1.96 * std_error
    assert first[1:] == pytest.approx(normal_interval, abs=std_error / 2, rel=0)


def test_rand_index_handles_pair_counts_exceeding_64_bits(spark):
    a, b, c = 6 * 10**11, 3 * 10**11, 10**11
    contingency_df = create_inline_table(
        spark, [("p", "p", a), ("q", "q", b), ("p", "q", c)], CONTINGENCY_SCHEMA
    )
    cell_pairs = math.comb(a, 2) + math.comb(b, 2) + math.comb(c, 2)
    row_pairs = math.comb(a + c, 2) + math.comb(b, 2)
    col_pairs = math.comb(a, 2) + math.comb(b + c, 2)
    expected_index = Fraction(row_pairs * col_pairs, math.comb(a + b + c, 2))
    expected_ari = (cell_pairs - expected_index) / (
        Fraction(row_pairs + col_pairs, 2) - expected_index
    )
    actual = hypothesis.adjusted_rand_index(contingency_df).first()
    assert actual == (a + b + c, c, pytest.approx(float(expected_ari)))


@pytest.mark.parametrize(
    ("cells", "expected"), [([("p", "q", 9)], (9, 9, 1.0)), ([], (0, 0, None))]
)
def test_rand_index_with_single_cluster_or_empty_input(spark, cells, expected):
    assert (
        hypothesis.adjusted_rand_index(
            create_inline_table(spark, cells, CONTINGENCY_SCHEMA)
        ).first()
        == expected
    )
