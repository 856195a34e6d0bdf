"""Tests against independent reference values: a hand-computed dataset and published figures."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from cartloom.operators import hypothesis, rules
from cartloom.operators.frames import create_inline_table
from cartloom.plans.mining import segments
from cartloom.plans.recommendation import related, systems

# Purchase counts before the cutoff: a=81, b=60, c=5, d=60, e=4. Only ann buys after the cutoff
# (b and e), giving 127 baskets in total. No two products share a price band.
TRAIN_BASKETS = {"ann": "a", "cy": "c"} | {
    f"{basket}{buyer_idx}": basket
    for basket, n_buyers in {"ab": 60, "ad": 20, "d": 40, "ce": 4}.items()
    for buyer_idx in range(n_buyers)
}
GROUPS = {"a": 1, "b": 1, "c": 1, "d": 2, "e": 2}

RULE_BASED_RECOMMENDATIONS = [
    ("b", "rule"),
    ("d", "rule"),
    ("c", "popular"),
    ("e", "popular"),
]
EXPECTED_RECOMMENDATIONS = {
    systems.rec_most_popular: {"ann": [("b", 60), ("d", 60), ("c", 5), ("e", 4)]},
    systems.rec_category_popular: {
        "ann": [("b", 1), ("c", 1)],
        "ad0": [("b", 1), ("c", 1)],
    },
    systems.rec_item_cf: {
        "ann": [
            ("b", 60 / math.sqrt(81 * 60), False),
            ("d", 20 / math.sqrt(81 * 60), False),
        ],
        "ce0": [("a", None, True), ("b", None, True), ("d", None, True)],
    },
    systems.rec_content: {
        "ann": [("b", 0.5, False), ("c", 0.5, False)],
        "ab0": [("c", 1.0, False)],
    },
    systems.rec_rules: {"ann": RULE_BASED_RECOMMENDATIONS},
    systems.rec_lifetime_rules: {"ann": RULE_BASED_RECOMMENDATIONS},
    systems.rec_segment_rules: {
        "ann": [("b", "Sul", 60 * 127 / (81 * 61)), ("d", "Sul", 20 * 127 / (81 * 60))],
        "cy": [("e", "Sul", 4 * 127 / (5 * 5))],
        "ce0": [],
    },
    systems.rec_hybrid: {
        "ann": [("b", 3 / 61, 3), ("d", 2 / 62, 2), ("c", 1 / 62, 1), ("e", None, 0)],
        "ce0": [("a", 2 / 61, 2), ("b", 2 / 62, 2), ("d", 2 / 63, 2)],
    },
    systems.rec_hybrid_lifetime: {
        "ann": [("b", 4 / 61, 4), ("d", 3 / 62, 3), ("c", 1 / 62, 1), ("e", None, 0)],
        "cy": [("e", 2 / 61, 2), ("a", 1 / 61, 1), ("b", 1 / 62, 1), ("d", None, 0)],
    },
    systems.rec_weighted_blend: {
        "ann": [("b", 1.0), ("c", 1 / 3), ("d", (61 / 180 + 1 / 3) / 3), ("e", None)]
    },
    related.related_products: {
        "a": [("b", 3 / 61, 3), ("d", 2 / 62, 2), ("c", 1 / 62, 1)]
    },
}
# Hits on ann's two holdout purchases: the first group includes b in its two recommendations,
# and the second includes both b and e in its four.
SYSTEMS_WITH_HIT_ON_B = ("Category-Popular", "CF-only")
SYSTEMS_WITH_BOTH_HITS = (
    "Most-Popular",
    "Apriori-only",
    "FP-Growth-only",
    "Hybrid (RRF)",
)


def test_rule_measures_match_reference_values(spark):
    pairs_df = create_inline_table(
        spark,
        [("all", "x", "y", 56, 89, 17, 15_039)],
        "scope string, item_a string, item_b string, n_a int, n_b int, n_both int, n_baskets int",
    )
    (rule,) = rules.pair_rules(pairs_df, 0.3).select(*rules.all_measures()).collect()
    expected = {
        "confidence": 0.303571428571,
        "lift": 51.2967495987,
        "leverage": 0.00110835793513,
        "conviction": 1.42739987145,
        "zhangs_metric": 0.984170294962,
        "jaccard": 0.1328125,
        "certainty": 0.299425465839,
        "kulczynski": 0.247291332263,
    }
    assert {name: rule[name] for name in expected} == pytest.approx(expected, rel=1e-9)


def test_holiday_category_chi_square_is_not_significant(spark):
    basket_counts_by_holiday = {
        False: [9465, 215, 60968, 3571, 59, 1794, 9898, 289, 7222, 625],
        True: [156, 3, 890, 71, 2, 31, 172, 4, 132, 9],
    }
    rows = [
        (is_holiday, *cell)
        for is_holiday, counts in basket_counts_by_holiday.items()
        for cell in enumerate(counts)
    ]
    contingency_df = create_inline_table(
        spark, rows, "holiday boolean, category int, n int"
    )
    result = hypothesis.chi_square_independence(
        contingency_df, "holiday", "category", "n"
    ).first()
    assert tuple(result) == pytest.approx((15.349940, 9, 0.08176140))


def test_best_trial_breaks_ties_by_strictest_thresholds():
    metrics_by_thresholds = {
        ("0.0005", "0.05"): (152, 8, 27.19),
        ("0.0003", "0.05"): (156, 10, 22.59),
        ("0.0003", "0.08"): (156, 7, 30.18),
        ("0.0002", "0.05"): (157, 10, 22.59),
    }
    trials = [
        rules.ThresholdTrial(*map(Decimal, thresholds), *metrics)
        for thresholds, metrics in metrics_by_thresholds.items()
    ]
    assert rules.best_trial(trials, max_useful_rules=300) == trials[1]
    assert rules.best_trial(trials, max_useful_rules=9) == trials[0]
