"""Tests for substring deduplication against brute-force n-gram counting."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from cartloom.llm.substrings import remove_repeats
from cartloom.llm.suffix_trees import DEPTH, PrefixPlan
from cartloom.operators.frames import create_inline_table
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    random_text,
)


def corpus(width: int) -> list[tuple[int | None, str | None]]:
    rng = random.Random(width)
    ngram = random_text(width, 1)
    too_short = random_text(width - 1, 2)
    passage = random_text(3 * width, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"a{n} {ngram} b{n} {too_short} c{n}" for n in range(120)),
        f"Ünï 🙂 {passage}\nbetween\t{passage.replace(' ', '  ')}",
        passage.upper(),
        "once " * width,
        "twice " * (width + 1),
        "tick tock " * (width // 2 + 2),
        "again " * 3000,
        *(" ".join(rng.choices("01", k=60)) for _ in range(30)),
        f"{random_text(50_000, 4)} {ngram}",
    ]
    return [
        *enumerate(texts),
        (900, random_text(width, 5)),
        (900, random_text(width, 5)),
        (None, ngram),
        (0, ""),
    ]


@pytest.mark.parametrize(
    "width, subtree_suffixes", [(35, 500_000), (35, 40), (12, 40), (1, 10**4)]
)
def test_removes_only_words_in_repeated_ngrams(spark, width, subtree_suffixes):
    rows = corpus(width)
    actual = remove_repeats(
        make_documents(spark, rows), width, subtree_suffixes
    ).collect()

    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert_columns_preserved(actual)
    expected = brute_force.remove_repeated_ngrams([row.text for row in actual], width)
    for row, expected_words in zip(actual, expected, strict=True):
        all_words = brute_force.spaced_words(row.text)
        assert brute_force.spaced_words(row.kept_text) == expected_words
        assert (row.n_words, row.n_removed) == (
            len(all_words),
            len(all_words) - len(expected_words),
        )
        for span in row.repeats:
            span_words = brute_force.spaced_words(row.text[span.start : span.end])
            assert span_words == all_words[span.first_word : span.end_word]
        assert row.repeats or row.kept_text == (row.text or "")


def test_prefix_plan_extends_prefixes_to_split_skewed_groups(spark):
    texts = [f"{random_text(34, 1)} end{n}" for n in range(600)] + [
        random_text(35, 2)
    ] * 600
    rows = [(chunk_id, False, text) for chunk_id, text in enumerate(texts)]
    chunks_df = create_inline_table(
        spark, rows, "piece bigint, repeated boolean, text string"
    )
    plan = PrefixPlan(min_words=35, n_groups=100).fitted(chunks_df, subtree_suffixes=50)
    suffixes = pa.Table.from_batches(
        plan.grouped_suffixes(chunks_df.toArrow().to_batches())
    )
    assert len(plan.crowded) == DEPTH
    assert len(suffixes) == len(texts)
    assert max(Counter(suffixes["group"].to_pylist()).values()) <= 50


def test_output_column_replaces_conflicting_input_column(spark):
    docs = make_documents(spark, [(1, "two words")]).withColumnRenamed(
        "rank", "N_WORDS"
    )
    (row,) = remove_repeats(docs).collect()
    assert row.n_words == 2 and "N_WORDS" not in row


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []
