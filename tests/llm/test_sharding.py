"""Tests for sharding: load balance, slot assignment and edge cuts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import Row
from pyspark.sql import functions as F

import corpus_pipeline
from cartloom.llm import sharding
from cartloom.llm.sharding import (
    assign_shards,
    select_feasible_moves,
    group_links,
    write_shards,
)
from cartloom.operators.frames import create_inline_table
from cartloom.sources.scratch import materialize_measured
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    random_text,
)


def validate_shard_sizes(rows: list[Row]) -> Counter:
    """Assert that each shard's slots are contiguous from zero and return the size per shard."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_colocates_small_groups_and_splits_hot_group(spark):
    texts = [random_text(20, 0)] * 700 + [
        random_text(5 + n % 30, n) for n in range(1, 1200)
    ]
    texts += [text for n, text in enumerate(texts[700:760]) for _ in range(1 + n % 3)]
    docs = make_documents(spark, enumerate(texts))
    sharded_rows = assign_shards(docs, group_links(docs, F.col("text")), 8).collect()

    shard_sizes = validate_shard_sizes(sharded_rows)
    assert (
        len(shard_sizes) == 8
        and max(shard_sizes.values()) <= 1.01 * shard_sizes.total() / 8
    )
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        shards_by_text[row.text].add(row.shard)
    assert len(shards_by_text.pop(texts[0])) > 1
    assert sum(len(shards) > 1 for shards in shards_by_text.values()) <= 2


def test_splits_duplicate_ids_exceeding_shard_capacity(spark):
    rows = [(n, random_text(5 + n % 30, n)) for n in range(1200)]
    rows += (
        [(-1, random_text(20, 0))] * 600
        + [(None, "")] * 300
        + [(-2, random_text(200, 1))] * 40
    )
    rows += rows[:50]
    docs = make_documents(spark, rows).repartition(5)
    sharded_rows = assign_shards(docs, group_links(docs, F.col("text")), 8).collect()

    shard_sizes = validate_shard_sizes(sharded_rows)
    assert max(shard_sizes.values()) <= 1.02 * shard_sizes.total() / 8
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert (
        len(
            {(row.doc_id, row.shard) for row in sharded_rows if row.doc_id in range(50)}
        )
        == 50
    )
    assert_columns_preserved(sharded_rows)


def test_detects_dense_graph_communities_under_tight_capacity(spark):
    rng = random.Random(0)
    links = [(n, n - n % 25 + rng.randrange(25)) for n in range(1000) for _ in range(4)]
    links += [(rng.randrange(1000), rng.randrange(1000)) for _ in range(100)]
    docs = spark.range(1000).toDF("doc_id")
    links_df = create_inline_table(
        spark, [*links, (None, 1), (2, 5000)], "source int, target int"
    )
    sharded_rows = assign_shards(docs, links_df, 4, size=F.lit(1), slack=0.05).collect()

    assert max(validate_shard_sizes(sharded_rows).values()) <= 1.05 * 250
    shard_by_id = {row.doc_id: row.shard for row in sharded_rows}
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in links) < 0.2 * len(links)


def test_full_shards_allow_cyclic_moves_but_reject_overflow():
    Move = Row("shard", "target", "worth", "size")
    cycle = [Move(0, 1, 0, 5), Move(1, 2, 0, 5), Move(2, 0, 0, 5)]
    overflow = Move(0, 1, -3, 4)
    accepted, shard_sizes = select_feasible_moves(
        [overflow, *cycle], [10, 10, 10], capacity=10
    )
    assert (sorted(accepted), shard_sizes) == (cycle, [10, 10, 10])


def test_edge_case_rows_get_unique_slots_and_are_written_in_order(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (None, "a"),
        (None, "a"),
        (None, None),
        (9, "é" * 10**6),
    ]
    docs = make_documents(spark, rows)
    sharded_df = assign_shards(docs, group_links(docs, F.col("text")), 3)
    sharded_rows = sharded_df.collect()
    validate_shard_sizes(sharded_rows)
    assert_columns_preserved(sharded_rows)
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in sharded_rows)

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, n_rows in Counter(row.shard for row in sharded_rows).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(n_rows))


def test_small_graph_writes_few_files_despite_many_shuffle_partitions(
    spark, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    session = spark.newSession()
    file_counts = []
    session.conf.set("spark.sql.shuffle.partitions", 4 * n_cores)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)

    def materialize_spy(df, **metric_exprs):
        materialized_df, metrics = materialize_measured(df, **metric_exprs)
        file_counts.append(len(materialized_df.inputFiles()))
        return materialized_df, metrics

    monkeypatch.setattr(sharding, "materialize_measured", materialize_spy)
    docs = make_documents(session, [(n, random_text(10, n % 540)) for n in range(600)])
    sharded_rows = assign_shards(docs, group_links(docs, F.col("text")), 4).collect()
    assert len(sharded_rows) == 600 and len(validate_shard_sizes(sharded_rows)) == 4
    assert len({(row.text, row.shard) for row in sharded_rows}) == 540
    assert max(file_counts) <= n_cores


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert assign_shards(docs, group_links(docs, F.col("text")), 16).collect() == []


def test_pipeline_colocates_similar_texts_and_sorts_by_shard_and_slot(spark):
    # The texts in each pair have a similarity of about 0.76, so deduplication keeps both.
    texts = [
        f"{random_text(100, n // 2)} {random_text(15, 1000 + n)}" for n in range(1000)
    ]
    rows = corpus_pipeline.place_in_shards(
        spark, make_documents(spark, enumerate(texts)), ""
    ).collect()
    shard_sizes = validate_shard_sizes(rows)
    shard_by_id = {row.doc_id: row.shard for row in rows}
    assert len(shard_by_id) == len(texts) and max(shard_sizes.values()) < 1.05 * min(
        shard_sizes.values()
    )
    assert sum(shard_by_id[n] == shard_by_id[n + 1] for n in range(0, 1000, 2)) > 150
    positions = [(row.shard, row.slot) for row in rows]
    assert positions == sorted(positions)
