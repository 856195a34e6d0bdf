"""Tests for column expressions against hand-calculated values and Python's exact arithmetic."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

import pytest
from pyspark.sql import functions as F

from cartloom.functions import distributions, lists, numbers, text
from cartloom.operators.frames import create_inline_table

RANKED_LIST_TYPE = "array<struct<item string, score double>>"


def apply_column_function(spark, function, rows, schema):
    df = create_inline_table(spark, rows, schema)
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


# The malformed strings below are synthetic test data.
@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (text.tidy, {" \t são  ": " são ", "a\x7f\x9fb": "ab", "": "", None: None}),
        (
            text.proper_case,
            {"d'ÁGUA-sul 3B": "D'Água-Sul 3b", "  a--b": "  A--B", "": "", None: None},
        ),
        (
            text.whole_number,
            {
                " 20 ": 20,
                "-1": -1,
                "+7.00": 7,
                "20.5": None,
                "20,5": None,
                "1234567890": None,
            },
        ),
        (
            text.parse_array_literal,
            {
                ' {a, "b",,a }\n': ["a", "b", "a"],
                "a,B": ["a", "B"],
                "{}": [],
                "": [],
                None: [],
            },
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert apply_column_function(
        spark, function, [(raw,) for raw in cases], "raw string"
    ) == list(cases.values())


def test_fraction_key_orders_fractions_beyond_double_precision(spark):
    n = 10**17
    fractions = [(n + 1, n), (n + 2, n + 1), (1, 1), (7, 7), (-1, 3), (-1, 2), (-7, 2)]
    keys = apply_column_function(
        spark, numbers.fraction_key, fractions, "top bigint, bottom bigint"
    )
    for first, first_key in zip(fractions, keys, strict=True):
        for second, second_key in zip(fractions, keys, strict=True):
            assert (first_key < second_key) == (Fraction(*first) < Fraction(*second))


def test_share_threshold_is_exact_and_inclusive(spark):
    rows = [(7, 100), (6, 100), (7 * 10**15 - 1, 10**17)]
    actual = apply_column_function(
        spark, partial(numbers.reaches_share, share=0.07), rows, "a long, b long"
    )
    assert actual == [True, False, False]


def test_normal_tail_is_accurate_for_extreme_z_scores(spark):
    z_scores = [0.0, -0.3, 1.96, 2.12, 2.13, 5.0, 20.0, 37.0]
    rows = [(z,) for z in [*z_scores, 38.0]]
    *p_values, extreme_p_value = apply_column_function(
        spark, distributions.two_sided_normal_tail, rows, "z double"
    )
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    assert p_values == pytest.approx(expected, rel=1e-12, abs=0)
    assert extreme_p_value == 0


def test_chi_square_tail(spark):
    cases = {
        (0.0, 3): 1.0,
        (3.841458820694124, 1): 0.05,
        (16.918977604620448, 9): 0.05,
        (900.0, 4): math.exp(-450) * 451,
        (5000.0, 4): 0.0,
    }
    rows = [*cases, (None, None)]
    *p_values, null_result = apply_column_function(
        spark, distributions.chi_square_tail, rows, "x double, dof int"
    )
    assert p_values == pytest.approx(list(cases.values()), rel=1e-11, abs=0)
    assert null_result is None


def make_ranked_list(items, scores=None):
    return list(zip(items, scores or [1.0] * len(items), strict=True))


def test_rank_fusion_breaks_ties_by_first_occurrence(spark):
    def fuse(*rankings):
        return lists.reciprocal_rank_fusion(rankings, 3)

    schema = "a array<string>, b array<string>, c array<string>"
    (fused,) = apply_column_function(
        spark, fuse, [(["z", "b"], [], ["a", "b", "c"])], schema
    )
    assert [tuple(entry) for entry in fused] == [
        ("b", 2 / 62),
        ("z", 1 / 61),
        ("a", 1 / 61),
    ]


def test_rank_fusion_preserves_exact_ties_in_long_lists(spark):
    """The scores tie (1/72 + 1/88 = 1/66 + 1/99), and each item occurs first in one of two rows."""

    def make_ranking(prefix, x_rank, y_rank):
        return [
            {x_rank: "x", y_rank: "y"}.get(rank, f"{prefix}{rank}")
            for rank in range(1, 41)
        ]

    def fuse(*rankings):
        return lists.reciprocal_rank_fusion(rankings, 40)

    first = make_ranking("a", 12, 6)
    second = make_ranking("b", 28, 39)
    rows = apply_column_function(
        spark,
        fuse,
        [(first, second), (second, first)],
        "a array<string>, b array<string>",
    )
    assert [[entry.item for entry in fused[:2]] for fused in rows] == [
        ["y", "x"],
        ["x", "y"],
    ]
    assert {entry.score for fused in rows for entry in fused[:2]} == {5 / 198}


def test_weighted_blend_scales_each_list_by_its_max_score(spark):
    row = (make_ranked_list("ab", [8.0, 2.0]), make_ranked_list("bc", [0.5, 0.25]))
    (blended,) = apply_column_function(
        spark,
        lambda *cols: lists.weighted_blend(cols, [1, 2], 5),
        [row],
        f"a {RANKED_LIST_TYPE}, b {RANKED_LIST_TYPE}",
    )
    assert [tuple(entry) for entry in blended] == [("b", 2.25), ("a", 1.0), ("c", 1.0)]


def test_pad_with_fallback_skips_existing_items(spark):
    row = (make_ranked_list("b"), make_ranked_list("abcd"))
    (padded,) = apply_column_function(
        spark,
        lambda *cols: lists.pad_with_fallback(*cols, 3),
        [row],
        f"a {RANKED_LIST_TYPE}, b {RANKED_LIST_TYPE}",
    )
    assert [tuple(entry) for entry in padded] == [("b", 1.0), ("a", None), ("c", None)]
