"""Tests for mining job outputs and for branches that small datasets don't normally exercise."""

from __future__ import annotations

import datetime
from collections import Counter
from itertools import chain, permutations, product

import pytest

from cartloom.operators.frames import create_inline_table
from cartloom.plans.definitions import definition_sql
from cartloom.plans.mining import baskets, conditional, general, handoff
from cartloom.plans.mining.miner import Miner, MiningSettings
from cartloom.plans.warehouse.model import open_warehouse
from cartloom.sources.store import TableStore
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.datasets import make_order_item, make_order, write_extracts


@pytest.fixture(scope="module")
def festive(spark, tmp_path_factory):
    """Build a warehouse where toys are bought with sweets at Christmas and with tools otherwise."""
    paired_item_by_date = {"2017-12-25": "sweets", "2017-07-03": "tools"}
    orders, items = [], []
    for (order_date, paired_item), index in product(
        paired_item_by_date.items(), range(20)
    ):
        order_id = f"{order_date}/{index}"
        orders.append(make_order(order_id, None, order_date))
        items += [
            make_order_item(order_id, 1, "toys"),
            make_order_item(order_id, 2, paired_item),
        ]
    categories = list(enumerate(["toys", "sweets", "tools"]))
    extracts_dir = write_extracts(
        tmp_path_factory.mktemp("festive"),
        raw_orders=orders,
        raw_order_items=items,
        raw_products=[
            {"product_id": name, "product_category_name": name}
            for _, name in categories
        ],
        category_mapping=[
            {"product_category_name": name, "category_group_id": n}
            for n, name in categories
        ],
        category_groups=[{"group_id": n, "group_name": name} for n, name in categories],
        public_holidays=[
            {"holiday_date": datetime.date(2017, 12, 25), "holiday_name": "Natal"}
        ],
    )
    return open_warehouse(spark, extracts_dir)


def test_strong_holiday_signal_produces_holiday_rules_and_all_outputs(
    spark, festive, tmp_path
):
    settings = MiningSettings(min_holiday_baskets=20, min_condition_baskets=20)
    store = TableStore(spark, str(tmp_path))
    ranked_rules_df = handoff.run_rule_mining(Miner(festive, settings), store)
    toy_rules_df = ranked_rules_df.where("query_item = 'toys'")
    assert collect_sorted_rows(
        toy_rules_df.select("condition", "rank", "recommended_item")
    ) == [
        ("all", 1, "sweets"),
        ("all", 2, "tools"),
        ("holiday", 1, "sweets"),
        ("non_holiday", 1, "tools"),
    ]
    assert store.read("holiday_gate").first().decision == "holiday"
    row_counts = dict(store.read("inventory").select("output", "n_rows").collect())
    assert row_counts == {
        "basket_size_summary": 5,
        "category_rules": 4,
        "category_sensitivity_sweep": 30,
        "conditional_category_rules": 4,
        "holiday_category_mix": 4,
        "holiday_gate": 1,
        "product_rules": 0,
        "product_threshold_trials": 15,
        "ranked_rules": 8,
        "ranked_rules_csv": 8,
    }
    (empty_csv,) = tmp_path.glob("product_rules/*/*.csv")
    assert empty_csv.read_text().startswith("condition,antecedent,consequent,")


def test_falls_back_to_seasonal_rules_with_too_few_holiday_baskets(festive):
    settings = MiningSettings(min_holiday_baskets=21, min_condition_baskets=20)
    rules_df = conditional.HolidayStudy(Miner(festive, settings)).conditional_rules()
    assert {rule.scope for rule in rules_df.collect()} == {"Verão", "Inverno"}


def test_skips_thresholds_that_produce_too_many_rules(festive):
    settings = MiningSettings(
        min_product_baskets=1, trial_confidences=(0.1, 0.9), max_useful_rules=3
    )
    thresholds = Miner(festive, settings).product_thresholds
    assert (str(thresholds.min_support), str(thresholds.min_confidence)) == (
        "0.0010",
        "0.9",
    )
    assert thresholds.n_rules == 2


def test_product_mining_over_hundreds_of_frequent_products(spark, awkward):
    """With no products filtered, the two large orders form wide baskets over an open vocabulary."""
    settings = MiningSettings(
        min_product_baskets=1, trial_supports=(0.003,), trial_confidences=(0.05,)
    )
    miner = Miner(open_warehouse(spark, awkward), settings)
    assert miner.frequent_product_baskets.census.n_wide == 2

    transactions = [
        products
        for _, products in run_sql(awkward, definition_sql("product_baskets"))[1]
    ]
    item_counts = Counter(chain.from_iterable(transactions))
    pair_counts = Counter(
        chain.from_iterable(permutations(basket, 2) for basket in transactions)
    )
    expected = [
        (a, b, n)
        for (a, b), n in pair_counts.items()
        if 1000 * n >= 3 * len(transactions) and 20 * n >= item_counts[a]
    ]
    actual_df = miner.product_rules().select("antecedent", "consequent", "n_both")
    assert_same_rows(collect_sorted_rows(actual_df), expected)


def test_merge_rule_tables_prefers_first_algorithm(spark):
    schema = "antecedent string, consequent string, support double, confidence double, lift double"
    first_df = create_inline_table(spark, [("a", "b", 0.1, 0.5, 2)], schema)
    second_df = create_inline_table(
        spark, [("a", "b", 0.1, 0.5, 3), ("b", "c", 0.2, 0.4, 1)], schema
    )
    merged_df = general.merge_rule_tables({"first": first_df, "second": second_df})
    actual = collect_sorted_rows(
        merged_df.select("antecedent", "lift", "n_miners", "algorithm")
    )
    assert actual == [("a", 2.0, 2, "first"), ("b", 1.0, 1, "second")]


def test_exported_baskets_are_parsed_into_sets(spark):
    rows = [(1, '{b, "a",b}'), (2, "{}"), (3, None)]
    parsed_df = baskets.parse_exported_baskets(
        create_inline_table(spark, rows, "id int, text string"), "text"
    )
    assert collect_sorted_rows(parsed_df) == [(1, 3, ["a", "b"])]
