"""Test the category hierarchy, category rollup and group maintenance jobs."""

from __future__ import annotations

import random
from itertools import combinations
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from cartloom.operators import hierarchy
from cartloom.operators.frames import create_inline_table
from cartloom.plans.definitions import definition_sql
from cartloom.plans.taxonomy import groups, rollup, similarity
from cartloom.plans.warehouse.model import open_warehouse
from cartloom.sources.extracts import Extracts
from cartloom.sources.store import MissingTableError, TableStore
from tests import brute_force
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.datasets import make_order_item, make_order, write_extracts

LINES_PER_CATEGORY_SQL = """
SELECT product_category_name, count(*)
FROM (SELECT DISTINCT * FROM raw_order_items) JOIN raw_products USING (product_id)
GROUP BY ALL
"""


@pytest.fixture(scope="module")
def pairs(awkward):
    columns, rows = run_sql(awkward, definition_sql("category_similarity"))
    return {row[:2]: dict(zip(dict(columns), row, strict=True)) for row in rows}


@pytest.fixture(scope="module")
def trees(pairs):
    return {
        measure: brute_force.ward(
            {pair: 1 - stats[measure] for pair, stats in pairs.items()}
        )
        for measure in similarity.MEASURES
    }


def test_merge_tree(spark, awkward, trees):
    expected = [
        (measure, step, *merge)
        for measure, merges in trees.items()
        for step, merge in enumerate(merges, start=1)
    ]
    assert_same_rows(
        collect_sorted_rows(similarity.category_merge_tree(spark, awkward)), expected
    )


def test_mutual_nearest_neighbor_merges_preserve_tie_break_order(spark, monkeypatch):
    monkeypatch.setattr(hierarchy, "SMALL_GRAPH", 22)
    rng = random.Random(0)
    names = [f"c{i:02}" for i in range(30)]
    similarities = {
        pair: rng.choice([0.25, 0.5])
        for pair in rng.sample(list(combinations(names, 2)), 14)
    }
    merges_df = hierarchy.ward_hierarchy(
        create_inline_table(spark, [(name,) for name in names], "name string"),
        create_inline_table(
            spark,
            [(*pair, s) for pair, s in similarities.items()],
            "a string, b string, s double",
        ),
    )
    expected = brute_force.ward(
        {pair: 1 - similarities.get(pair, 0.0) for pair in combinations(names, 2)}
    )
    assert_same_rows(
        collect_sorted_rows(merges_df),
        [(step, *merge) for step, merge in enumerate(expected, start=1)],
    )


def test_rollup_scales_to_3000_categories_without_partition_skew(spark, tmp_path):
    names = [f"{i:04}" for i in range(3000)]
    extracts_dir = write_extracts(
        tmp_path,
        raw_products=[
            {"product_id": name, "product_category_name": name} for name in names
        ],
        raw_orders=[make_order(name[:3], "c") for name in names[::10]],
        raw_order_items=[make_order_item(name[:3], int(name), name) for name in names],
    )
    mapping_rows = (
        rollup.category_rollup(spark, extracts_dir)
        .select(*rollup.MAPPING_COLUMNS)
        .collect()
    )
    assert sorted(name for name, _ in mapping_rows) == names
    assert len({group for _, group in mapping_rows}) == 10
    assert len({(name[:3], group) for name, group in mapping_rows}) == 300

    pairs = similarity.CoPurchases(Extracts(spark, extracts_dir))._every_pair()
    partition_sizes = [
        n for _, n in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 * 2999 // 2 and max(
        partition_sizes
    ) < 0.4 * sum(partition_sizes)


def cut_into_ten_clusters(merges):
    clusters = {name: {name} for merge in merges for name in merge[:2]}
    for left, right, *_ in merges[:-9]:
        clusters[left] |= clusters.pop(right)
    return list(clusters.values())


def lift_ratio(pairs, clusters):
    """Return the ratio of mean intra- to inter-cluster lift; the basket count cancels out."""
    lifts = {True: [], False: []}
    for pair, stats in pairs.items():
        if stats["n_both"]:
            same_cluster = any(cluster.issuperset(pair) for cluster in clusters)
            lifts[same_cluster].append(stats["n_both"] / stats["n_a"] / stats["n_b"])
    return fmean(lifts[True]) / fmean(lifts[False])


def test_rollup_selects_best_measure_and_names_groups(
    spark, awkward, tmp_path, pairs, trees
):
    ratios = {
        measure: lift_ratio(pairs, cut_into_ten_clusters(merges))
        for measure, merges in trees.items()
    }
    best_measure = max(ratios, key=lambda measure: round(ratios[measure], 9))
    item_counts = dict(run_sql(awkward, LINES_PER_CATEGORY_SQL)[1])
    expected = []
    for group in cut_into_ten_clusters(trees[best_measure]):
        top_categories = sorted(group, key=lambda name: (-item_counts[name], name))[:3]
        description = "top categories: " + ", ".join(top_categories)
        evaluation = best_measure, ratios[best_measure], ratios[best_measure] >= 1.5
        expected += [
            (name, top_categories[0], description, *evaluation) for name in group
        ]

    store = TableStore(spark, str(tmp_path))
    actual_df = rollup.run_category_rollup(Extracts(spark, awkward), store)
    assert_same_rows(collect_sorted_rows(actual_df.drop("category_group_id")), expected)
    lookups = rollup.derived_lookups(store)
    assert collect_sorted_rows(lookups["category_mapping"]) == collect_sorted_rows(
        actual_df.select(*rollup.MAPPING_COLUMNS)
    )
    assert {row.group_id for row in lookups["category_groups"].collect()} == set(
        range(1, 11)
    )


def test_publish_best_grouping_fails_without_stored_result(spark, awkward, tmp_path):
    with pytest.raises(MissingTableError):
        rollup.publish_best_grouping(
            Extracts(spark, awkward), TableStore(spark, str(tmp_path))
        )


@pytest.mark.parametrize(
    ("names", "expected"),
    [
        ({1: "x", 9: "y"}, ["x", "b"]),
        ({1: "b", 2: "a"}, ["b", "a"]),
        ({1: "b"}, ["a", "b"]),
    ],
)
def test_group_renames_are_atomic_and_idempotent(spark, tmp_path, names, expected):
    store = TableStore(spark, str(tmp_path))
    schema = "group_id long, group_name string, description string"
    store.publish(
        groups.GROUPS,
        create_inline_table(spark, [(1, "a", None), (2, "b", "kept")], schema),
    )
    for _ in range(2):
        groups.run_rename(store, names)
        actual = collect_sorted_rows(store.read(groups.GROUPS))
        assert actual == [(1, expected[0], None), (2, expected[1], "kept")]


def test_group_report_quotes_every_field(spark, awkward, tmp_path):
    store = TableStore(spark, str(tmp_path))
    report_df = groups.run_group_report(open_warehouse(spark, awkward), store)
    (csv_path,) = Path(tmp_path).glob("group_report_csv/*/*.csv")
    rows = [report_df.columns, *report_df.collect()]
    expected_lines = [",".join(f'"{value}"' for value in row) for row in rows]
    assert sorted(csv_path.read_text().splitlines()) == sorted(expected_lines)
    totals = dict(store.read("group_report_totals").select("subject", "n").collect())
    assert totals["facts"] == len(run_sql(awkward, definition_sql("facts"))[1])
