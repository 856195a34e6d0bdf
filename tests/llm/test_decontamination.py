"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartloom.llm.automaton import WindowAutomaton
from cartloom.llm.decontamination import drop_contaminated, find_contamination
from cartloom.llm.words import ALPHANUMERIC, Words
from cartloom.operators.frames import create_inline_table
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    random_text,
    random_words,
)

QUESTION = random_words(30, seed=1)
ITEMS = [
    (10, " ".join(QUESTION[:20])),
    (9, " ".join(QUESTION[8:]) + "?"),
    (9, "Short ANSWER"),
    (9, "Short ANSWER"),
    (None, "nameless item"),
    (3, None),
    (4, " ... "),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "Über 🙂: " + ",\n".join(QUESTION) + " -- the end",
    " ".join(QUESTION[:9]),
    "a short, answer; a short answers; a nameless item",
    f"{random_text(200_000, seed=2)} short answer",
]


def two_letter_texts(max_words: int) -> st.SearchStrategy[list[str]]:
    text_strategy = st.lists(st.sampled_from("aaabbc"), max_size=max_words).map(
        " ".join
    )
    return st.lists(text_strategy, max_size=4)


@given(two_letter_texts(30), two_letter_texts(8), st.integers(1, 5))
def test_automaton_finds_all_overlapping_matches(texts, items, width):
    texts = [f"{text} " * 9 for text in texts]
    automaton = WindowAutomaton(
        Words([item.encode() for item in items], ALPHANUMERIC), width
    )
    words = Words([text.encode() for text in texts], ALPHANUMERIC)
    starts, ends, pattern_ids = automaton.find(words)
    text_ids, item_ids = automaton.items_by_text(words.owners[starts], pattern_ids)
    hit_counts = words.total(words.covered(starts, ends))
    actual = [
        (words.counts[n], hit_counts[n], item_ids[text_ids == n].tolist())
        for n in np.arange(len(texts))
    ]
    assert actual == brute_force.contamination(texts, enumerate(items), width)


@pytest.mark.parametrize("automaton_text_bytes", [10**6, 70])
def test_hits_and_offsets_with_single_or_multiple_automata(spark, automaton_text_bytes):
    rows = [*enumerate(TEXTS), (7, TEXTS[7]), (None, TEXTS[9]), (7, "clean")]
    benchmark_df = create_inline_table(spark, ITEMS, "item_id int, text string")
    actual = find_contamination(
        make_documents(spark, rows),
        benchmark_df,
        automaton_text_bytes=automaton_text_bytes,
    ).collect()

    assert len(actual) == len(rows)
    assert_columns_preserved(actual)
    expected = brute_force.contamination([row.text for row in actual], ITEMS, 10)
    assert [(row.n_words, row.n_hit, row.item_ids) for row in actual] == expected
    matches_by_text = {
        row.text: [row.text[span.start : span.end] for span in row.spans]
        for row in actual
    }
    assert matches_by_text[TEXTS[7]] == [",\n".join(QUESTION)]
    assert matches_by_text[TEXTS[9]] == ["short, answer", "nameless item"]
    assert matches_by_text[TEXTS[10]] == ["short answer"]


def test_question_and_answer_fields_are_matched_separately(spark):
    benchmark_df = create_inline_table(
        spark, [("q1", "two plus two", "four")], "item_id string, q string, a string"
    )
    docs_df = make_documents(spark, enumerate(["Four!", "two plus", "two plus two"]))
    actual = (
        find_contamination(docs_df, benchmark_df, fields=["q", "a"])
        .orderBy("doc_id")
        .collect()
    )
    assert [row.item_ids for row in actual] == [["q1"], [], ["q1"]]


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_tables(spark):
    docs_df = make_documents(spark, enumerate(TEXTS[:10])).withColumnRenamed(
        "rank", "n_hit"
    )
    benchmark_df = create_inline_table(spark, ITEMS, "item_id int, text string")
    clean_rows = drop_contaminated(docs_df, benchmark_df).orderBy("doc_id").collect()
    assert (
        clean_rows == docs_df.where("doc_id NOT IN (7, 9)").orderBy("doc_id").collect()
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 10
    assert drop_contaminated(docs_df.limit(0), benchmark_df).collect() == []
