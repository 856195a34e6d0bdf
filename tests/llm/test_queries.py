"""Integration tests for the corpus queries and pipeline on Parquet tables."""

from __future__ import annotations

import hashlib
import zlib
from importlib.resources import files
from pathlib import Path

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from cartloom.llm import queries
from cartloom.llm.corpus import read_table
from cartloom.sources.scratch import materialize
from tests.llm import brute_force


@pytest.fixture(scope="module")
def folder(data_root: Path) -> str:
    return str(data_root / "sf0.01")


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.repeated_passages]
)
def test_query_matches_reference_sql(spark, folder, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    sql = files("cartloom.llm").joinpath(f"sql/{query.__name__}.sql").read_text()
    assert sorted(query(spark, folder).collect()) == sorted(
        connection.sql(sql).fetchall()
    )


@pytest.mark.parametrize(
    "query, label, fold, accuracy",
    [
        (queries.quality_scores, "quality", (3, 1), 0.98),
        (queries.toxicity_scores, "toxic", (5, 0), 0.93),
    ],
)
def test_held_out_accuracy_without_label_leakage(
    spark, folder, tmp_path, query, label, fold, accuracy
):
    labels_df = table(folder, "labels")
    held_out = labels_df.doc_id.map(
        lambda n: zlib.crc32(str(n).encode()) % fold[0] == fold[1]
    )
    # Invert the held-out labels so that any leakage into training lowers accuracy.
    labels_df.assign(**{label: labels_df[label] ^ held_out}).to_parquet(
        tmp_path / "labels.parquet"
    )
    table(folder, "documents").to_parquet(tmp_path / "documents.parquet")

    scored_df = labels_df.merge(query(spark, str(tmp_path)).toPandas(), how="left")
    assert scored_df.held_out.tolist() == held_out.tolist()
    assert (scored_df.predicted == (scored_df.score >= 0.5)).all()
    assert (scored_df.predicted == scored_df[label])[held_out].mean() >= accuracy


def test_shards_are_balanced_and_colocate_identical_texts(spark, folder):
    sharded_df = table(folder, "documents").merge(
        queries.shard_assignment(spark, folder).toPandas()
    )
    assert sharded_df.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in sharded_df.text
    ]
    shard_sizes = sharded_df.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(16))
        and shard_sizes.max() <= 1.01 * shard_sizes.min()
    )
    assert sharded_df.groupby("text").shard.nunique().max() == 1


def test_secret_digests_match_reference_rules(spark, folder):
    findings_df = table(folder, "documents").merge(
        queries.secret_findings(spark, folder).toPandas()
    )
    for row in findings_df.itertuples():
        matches = brute_force.find_secrets_by_rules(row.text, whole=True)
        spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_each_pipeline_stage_produces_expected_output(spark, folder):
    stage_dfs = [read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw_df, filtered_df, deduped_df, clean_df, mixed_df, sharded_df = (
        df.toPandas() for df in stage_dfs
    )

    labels_df = table(folder, "labels")
    assert (
        labels_df.doc_id.isin(filtered_df.doc_id) == labels_df.quality
    ).mean() > 0.99
    components = brute_force.near_duplicate_components(
        dict(zip(filtered_df.doc_id, filtered_df.text)), 5
    )
    assert sorted(deduped_df.doc_id) == sorted(set(components.values()))
    hits = brute_force.contamination(
        deduped_df.text, table(folder, "benchmark").to_numpy(), 10
    )
    assert sorted(clean_df.doc_id) == sorted(
        deduped_df.doc_id[[not n_hit for _, n_hit, _ in hits]]
    )
    assert len(raw_df) > len(filtered_df) > len(deduped_df) > len(clean_df)

    doc_sizes, sampled_sizes = (
        df.text.map(brute_force.spaced_words).map(len) for df in (clean_df, mixed_df)
    )
    weights = pd.Series(dict(zip(sorted(set(clean_df.source)), (5, 2, 1) * 7)))
    targets = doc_sizes.sum() * weights / weights.sum()
    assert (
        sampled_sizes.groupby(mixed_df.source).sum() - targets
    ).abs().max() <= doc_sizes.max() / 2
    assert sorted(sharded_df.doc_id) == sorted(mixed_df.doc_id)
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(
        stage_dfs[-1].collect()
    )


@pytest.mark.parametrize("n_rows", [0, 60])
def test_pipeline_handles_edge_case_and_empty_tables(spark, folder, tmp_path, n_rows):
    docs_df = (
        table(folder, "documents")
        .head(40)
        .astype({"doc_id": "Int64", "n_chars": "Int64"})
    )
    for offset, column in enumerate(docs_df.columns):
        docs_df.loc[offset::9, column] = None
    docs_df = pd.concat([docs_df, docs_df.head(20)]).assign(
        key="mine", row="mine", copies="mine"
    )
    docs_df.to_parquet(tmp_path / "all.parquet", index=False)
    read_table(spark, str(tmp_path), "all").limit(n_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for name in ("labels", "benchmark"):
        read_table(spark, folder, name).limit(n_rows).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(rows) == bool(n_rows)
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert all(row.key == row.row == row.copies == "mine" for row in rows)
