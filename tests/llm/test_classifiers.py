"""Tests for the quality and toxicity classifiers and their underlying models."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartloom.llm.arrays import lengths_to_offsets
from cartloom.llm.boosting import BoostedTrees
from cartloom.llm.convnet import ConvNet, PackedSequences
from cartloom.llm.labels import collect_within_budget, sample_labelled_docs
from cartloom.llm.quality import (
    document_statistics,
    drop_low_quality,
    fit_quality_model,
)
from cartloom.llm.toxicity import flag_toxic, tune_language_thresholds, score_toxicity
from cartloom.operators.frames import create_inline_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    random_text,
    random_words,
)

LABELS_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_LABELS = [(None, 1), (0, None), (10**9, 0)]


def test_boosted_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    trees = BoostedTrees.fit(features[:2000], labels[:2000], seed=0)
    assert (
        np.mean((trees.probabilities(features[2000:]) >= 0.5) == labels[2000:]) > 0.95
    )


def test_convnet_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ConvNet(rng.normal(size=(9, 3)), (1, 3), 2, rng)
    network.embeddings = network.embeddings.astype(float)
    batch = PackedSequences(
        rng.integers(1, 9, (11, 2)), lengths_to_offsets(np.array([4, 0, 1, 6]))
    )
    labels = np.array([1, 0, 0, 1])
    grads, tokens, token_grads = network.gradients(batch, labels)
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, tokens, token_grads[:, None])

    weights = [
        *network.taps,
        network.biases,
        network.head,
        network.intercept,
        network.embeddings[1:],
    ]
    for weight, grad in zip(weights, [*grads, embedding_grads[1:]], strict=True):
        for index in np.ndindex(weight.shape):
            losses = []
            for step in (1e-3, -2e-3, 1e-3):
                weight[index] += step
                losses.append(
                    np.logaddexp(0, (1 - 2 * labels) * network.logits(batch)).mean()
                )
            assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
                grad[index], abs=1e-4
            )


def test_batched_logits_match_per_sequence_logits():
    rng = np.random.default_rng(1)
    network = ConvNet(rng.normal(size=(5000, 4)), (1, 2, 5), 3, rng)
    lengths = np.array([8185, 0, 3, 20_000, 1, *rng.integers(0, 9, 3000)])
    batch = PackedSequences(
        rng.integers(1, 5000, (lengths.sum(), 1)), lengths_to_offsets(lengths)
    )
    unbatched_logits = [
        network.logits(batch.take(np.array([n])))[0] for n in range(len(lengths))
    ]
    assert network.logits(batch) == pytest.approx(unbatched_logits, abs=1e-5)


def test_document_statistics_on_short_texts():
    texts = [b"", b"Go go GO now.\nstop #1\nstop #1", b"#1"]
    stats = {name: values[1] for name, values in document_statistics(texts).items()}
    assert stats["stuttered_words"] == 2 / 8
    assert (stats["repeated_words"], stats["top_word"]) == (4 / 8, 2 / 8)
    assert (stats["repeated_lines"], stats["finished_lines"]) == (1 / 3, 1 / 3)
    assert (stats["upper_case"], stats["symbols"], stats["digits"]) == (
        3 / 29,
        2 / 29,
        2 / 29,
    )
    assert not any(values[0] for values in document_statistics(texts).values())
    assert document_statistics(texts)["stuttered_words"][2] == 0


def test_training_sample_respects_row_and_byte_limits(spark):
    docs_df = make_documents(spark, [(n % 50, "x" * 10) for n in range(100)])
    labels_df = create_inline_table(
        spark, [(n, n % 2) for n in range(200)] * 2 + EDGE_CASE_LABELS, LABELS_SCHEMA
    )
    sample_df = sample_labelled_docs(
        docs_df, labels_df, F.col("text"), max_rows=20, seed=1
    )
    assert sample_df.count() == sample_df.select("doc_id").distinct().count() == 20
    assert len(collect_within_budget(sample_df, F.length("example"), max_bytes=75)) == 7


def test_drops_low_quality_docs_and_scores_edge_case_texts(spark):
    # Every third text is corrupted for the test, in one of three ways.
    def make_corrupted_text(n: int) -> str:
        corruptions = [
            lambda word: f"{word} |",
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word} " * 5,
        ]
        return " ".join(map(corruptions[n // 3 % 3], random_words(20 + n, n)))

    texts = [
        random_text(20 + n, n) if n % 3 else make_corrupted_text(n) for n in range(300)
    ]
    labels_df = create_inline_table(
        spark,
        [(n, int(n % 3 > 0)) for n in range(0, 300, 2)] + EDGE_CASE_LABELS,
        LABELS_SCHEMA,
    )
    docs_df = make_documents(
        spark, [*enumerate(texts), (1, texts[1]), (301, random_text(200_000, 0))]
    )
    retained_rows = drop_low_quality(docs_df, labels_df).collect()
    assert sorted(row.doc_id for row in retained_rows) == [
        1,
        *(n for n in range(302) if n % 3),
    ]
    assert_columns_preserved(retained_rows)

    edge_case_df = make_documents(spark, enumerate(EDGE_CASE_TEXTS)).orderBy("doc_id")
    scores = [
        row[0]
        for row in edge_case_df.select(
            fit_quality_model(docs_df, labels_df).score("text")
        ).collect()
    ]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)
    untrained_model = fit_quality_model(docs_df.limit(0), labels_df)
    assert {
        row[0] for row in edge_case_df.select(untrained_model.score("text")).collect()
    } == {0.5}


def test_detects_toxicity_in_unseen_variants_and_at_end_of_long_texts(spark):
    # The toxic words are synthetic, with varying suffixes.
    def make_text(n: int) -> str:
        words, rng = random_words(60, n), random.Random(n)
        for _ in range(0 if n % 4 else 2):
            words.insert(rng.randrange(60), f"grumq{rng.choice('aeiou')}{n}")
        return " ".join(words)

    long_text = random_text(100_000, 0)
    rows = [(n, make_text(n)) for n in range(600)] + [
        (600, f"{long_text} {make_text(600)}"),
        (601, long_text),
    ]
    rows += [(603, text) for text in EDGE_CASE_TEXTS] + [rows[4]]
    docs_df = make_documents(spark, rows).withColumn(
        "lang", F.when(F.col("doc_id") % 3 > 0, "xx")
    )
    labels_df = create_inline_table(
        spark,
        [(n, int(n % 4 == 0)) for n in range(400)] + EDGE_CASE_LABELS,
        LABELS_SCHEMA,
    )
    scored_rows = score_toxicity(docs_df, labels_df, max_training_rows=200).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.toxic == (row.doc_id % 4 == 0)
        for row in scored_rows
    )

    assert not any(
        row.toxic for row in score_toxicity(docs_df, labels_df.limit(0)).collect()
    )
    assert score_toxicity(docs_df.limit(0), labels_df).collect() == []


def test_tunes_decision_threshold_per_language(spark):
    scores = {"shy": (0.05, 0.205), "loud": (0.705, 0.9), None: (0.1, 0.9)}
    rows = [
        (lang, pair[label], label) for lang, pair in scores.items() for label in (0, 1)
    ] * 10
    scored_df = create_inline_table(
        spark, [*rows, ("rare", 0.1, 1)], "lang string, score double, label int"
    )
    assert dict(tune_language_thresholds(scored_df).collect()) == {
        "shy": 0.2,
        "loud": 0.71,
        None: 0.5,
    }


def test_thresholds_can_be_applied_to_another_corpus(spark):
    thresholds_df = create_inline_table(
        spark, [("shy", 0.2), (None, 0.7)], "lang string, threshold double"
    )
    rows = [
        (lang, score, "mine") for lang in ("shy", None, "new") for score in (0.3, 0.6)
    ]
    scored_df = create_inline_table(
        spark, rows, "lang string, score double, language string"
    )
    flagged = {
        row[:3] for row in flag_toxic(scored_df, thresholds_df).collect() if row.toxic
    }
    assert flagged == {("shy", 0.3, "mine"), ("shy", 0.6, "mine"), ("new", 0.6, "mine")}
