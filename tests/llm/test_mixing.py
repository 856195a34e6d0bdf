"""Tests for source mixing and pivotal sampling invariants."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartloom.llm.frames import number_duplicates
from cartloom.llm.mixing import (
    cycled_weights,
    sample_mixture,
    mix_sources,
    pivotal_sample,
)
from cartloom.operators.frames import create_inline_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    random_text,
)

WEIGHTS_SCHEMA = "source string, weight double"


def test_pivotal_sample_preserves_inclusion_probabilities_and_group_sizes():
    probabilities = np.array([0.1, 0.5, 0.9, 0.3, 0, 0.7, 0.25])
    sizes = np.array([5, 1, 2, 9, 4, 3, 1e-9])
    n_groups = 20_000
    rounded = pivotal_sample(
        np.tile(probabilities, n_groups),
        np.tile(sizes, n_groups),
        np.arange(n_groups * len(sizes)),
        np.full(n_groups, len(sizes)),
    ).reshape(n_groups, -1)
    assert (rounded % 1 > 0).sum(axis=1).max() == 1
    assert rounded @ sizes == pytest.approx(probabilities @ sizes)
    assert rounded.mean(axis=0) == pytest.approx(probabilities, abs=0.015)


def test_targets_are_capped_redistributed_and_met_within_half_a_document(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 1500
        + ["mid"] * 500
        + [None] * 300
        + ["tiny"] * 10
        + ["unweighted"] * 20
    )
    rows = [
        (doc_id, source, rng.randint(0, 60)) for doc_id, source in enumerate(sources)
    ]
    rows += [(None, "mid", 50)] * 200 + [(1, "hot", None)]
    docs_df = create_inline_table(spark, rows, "doc_id int, source string, tokens int")
    weights_df = create_inline_table(
        spark,
        [("hot", 1), ("mid", 2), (None, 1), ("tiny", 5), ("gone", 9)],
        WEIGHTS_SCHEMA,
    )
    mixed_rows = mix_sources(docs_df, weights_df, F.col("tokens"), fan_in=12).collect()

    rows_by_source = defaultdict(list)
    for row in mixed_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    tokens_per_weight = (sum(sizes.values()) - 3 * sizes["tiny"]) / 4
    targets = {
        "hot": tokens_per_weight,
        "mid": 2 * tokens_per_weight,
        None: tokens_per_weight,
        "tiny": 3 * sizes["tiny"],
        "unweighted": 0,
    }
    assert len(mixed_rows) == len(rows)
    for source, source_rows in rows_by_source.items():
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(targets[source]) for row in source_rows)
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - targets[source])
            <= 30
        )
        assert all(
            abs(row.copies - targets[source] / sizes[source]) < 1 for row in source_rows
        )

    repartitioned_rows = mix_sources(
        docs_df.repartition(5), weights_df, F.col("tokens"), fan_in=12
    ).collect()
    assert Counter(repartitioned_rows) == Counter(mixed_rows)


def test_rows_with_skewed_doc_id_are_mixed_as_separate_documents(spark):
    id_col = F.col("id")
    docs_df = spark.range(9000, numPartitions=6).select(
        F.when(id_col % 3 > 0, id_col).otherwise(-1).alias("doc_id"),
        F.when(id_col % 2 > 0, "odd").alias("source"),
    )
    weights_df = create_inline_table(spark, [("odd", 7), (None, 3)], WEIGHTS_SCHEMA)
    mixed_rows = mix_sources(docs_df, weights_df, F.lit(1)).collect()
    copy_counts = Counter((row.source, row.copies) for row in mixed_rows)
    assert copy_counts == {
        ("odd", 1): 2700,
        ("odd", 2): 1800,
        (None, 0): 1800,
        (None, 1): 2700,
    }


def test_numbers_duplicates_without_shuffling_hot_key_to_one_partition(spark):
    skewed_df = spark.range(6000, numPartitions=6).selectExpr("least(id % 9, 2) AS key")
    numbered_rows = (
        number_duplicates(skewed_df, ["key"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    for key, n_rows in Counter(row.key for row in numbered_rows).items():
        assert sorted(row.repeat for row in numbered_rows if row.key == key) == list(
            range(n_rows)
        )
    assert len({row.task for row in numbered_rows if row.key == 2}) > 1


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["B", "a10", "a2", "é", "🙂", None]
    docs_df = create_inline_table(
        spark, [(source,) for source in reversed(sources * 2)], "source string"
    )
    assert dict(cycled_weights(docs_df, (5, 2, 1)).collect()) == dict(
        zip(sources, (5, 2, 1) * 2)
    )


def test_sample_mixture_preserves_rows_with_edge_case_texts(spark):
    rows = list(enumerate([*EDGE_CASE_TEXTS, random_text(100_000, seed=1)]))
    docs_df = make_documents(spark, rows).withColumns(
        {"source": F.lit("only"), "size": F.lit("mine")}
    )
    weights_df = cycled_weights(docs_df, [1])
    sampled_rows = sample_mixture(docs_df, weights_df, budget_share=2).collect()
    assert Counter(sampled_rows) == Counter(docs_df.collect() * 2)
    assert_columns_preserved(sampled_rows)
    assert (
        sample_mixture(
            docs_df.limit(0), cycled_weights(docs_df.limit(0), [1])
        ).collect()
        == []
    )
