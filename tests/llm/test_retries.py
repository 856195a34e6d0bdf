"""Test that every operator is deterministic under task retries and input row reordering."""

from __future__ import annotations

from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.concurrency import run_in_parallel
from cartloom.llm.chat import format_conversations
from cartloom.llm.decontamination import find_contamination
from cartloom.llm.fingerprints import find_edited_copies
from cartloom.llm.minhash import find_near_duplicates
from cartloom.llm.mixing import cycled_weights, mix_sources
from cartloom.llm.quality import fit_quality_model
from cartloom.llm.secret_scan import (
    fit_secret_model,
    scan_secrets,
    build_weakly_labelled_findings,
)
from cartloom.llm.sharding import assign_shards, group_links
from cartloom.llm.substrings import remove_repeats
from cartloom.llm.toxicity import score_toxicity
from cartloom.operators.frames import create_inline_table
from cartloom.sources.scratch import materialize
from tests.llm.texts import random_text


def make_labels(docs_df: DataFrame) -> DataFrame:
    return docs_df.sparkSession.range(100).selectExpr(
        "id AS doc_id", "int(id % 3 = 0) AS label"
    )


def make_benchmark(docs_df: DataFrame) -> DataFrame:
    return create_inline_table(
        docs_df.sparkSession, [(1, random_text(60, 7))], "item_id int, text string"
    )


def make_turns(docs_df: DataFrame) -> DataFrame:
    return docs_df.selectExpr(
        "doc_id % 7 AS conv_id", "doc_id AS turn", "source AS role", "text"
    )


OPERATORS = {
    "sharding": lambda df: assign_shards(df, group_links(df, F.col("text")), 4),
    "near duplicates": find_near_duplicates,
    "edited copies": find_edited_copies,
    "mixing": lambda df: mix_sources(df, cycled_weights(df, (5, 2, 1))),
    "secrets": lambda df: scan_secrets(
        df, fit_secret_model(build_weakly_labelled_findings(df))
    ),
    "repeated passages": lambda df: remove_repeats(df, 35),
    "toxicity": lambda df: score_toxicity(df, make_labels(df)),
    "quality": lambda df: df.select(
        "doc_id", fit_quality_model(df, make_labels(df)).score("text").alias("score")
    ),
    "decontamination": lambda df: find_contamination(df, make_benchmark(df)),
    "chat": lambda df: format_conversations(make_turns(df)),
}


def inject_task_failures(docs_df: DataFrame) -> DataFrame:
    """Randomly reorder rows on every read and fail each task once after its first batch."""

    def reorder_and_fail_once(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(len(batch)))
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("this failure is staged")

    return docs_df.mapInArrow(reorder_and_fail_once, docs_df.schema)


@pytest.fixture(scope="module")
def results(spark):
    # Cover exact duplicates, near duplicates and one ID with hundreds of rows. Tokens are fake.
    texts = [f"{random_text(60, n % 80)} token=made{n % 100:04}up" for n in range(120)]
    rows = [(n, text, "xx", f"s{n % 3}") for n, text in enumerate(texts)]
    schema = "doc_id bigint, text string, lang string, source string"
    docs_df = materialize(
        create_inline_table(spark, rows + rows[:1] * 300, schema).repartition(2)
    )

    def run_operator(name: str, with_failures: bool):
        result_df = OPERATORS[name](
            inject_task_failures(docs_df) if with_failures else docs_df
        )
        return (name, with_failures), Counter(map(repr, result_df.collect()))

    runs = (
        partial(run_operator, name, with_failures)
        for name in OPERATORS
        for with_failures in (False, True)
    )
    return dict(run_in_parallel(spark, *runs))


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_output(results, name):
    assert results[name, False] and results[name, True] == results[name, False]
