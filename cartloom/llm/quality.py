"""Classify document quality with gradient-boosted trees over text statistics."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cartloom.kernels.arrays import as_matrix, matrix_to_list_array
from cartloom.llm.arrays import lengths_to_offsets, combine, run_starts
from cartloom.llm.boosting import BoostedTrees
from cartloom.llm.labels import sample_labelled_docs
from cartloom.llm.words import (
    LOWER_CASE,
    WHITESPACE,
    Words,
    map_texts,
    make_tokenizer_rule,
)
from cartloom.operators.sampling import DEFAULT_SEED

MAX_TRAINING_ROWS = 50_000

_LINE_RULE = make_tokenizer_rule(b"\n\r")
_SENTENCE_ENDS = list(b".!?\"'")
_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": WHITESPACE,
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "emphatic_marks": b"!?",
    "symbols": bytes(
        ord(char)
        for char in string.punctuation
        if char not in _PROSE_PUNCTUATION + "!?"
    ),
    "non_ascii": bytes(range(128, 256)),
}
# Unclassified bytes (control characters) map to one extra class at the end.
_CLASS_OF_BYTE = bytes(
    [*(code in members for members in _BYTE_CLASSES.values()), True].index(True)
    for code in range(256)
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier whose features depend only on the text."""

    trees: BoostedTrees

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality, treating null as empty."""
        return map_texts(
            text,
            lambda texts: pa.array(
                self.trees.probabilities(_build_feature_matrix(texts))
            ),
            "double",
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Fit a classifier on ``labels`` (``doc_id``, ``label``), where 1 means high quality.

    Features for at most ``max_training_rows`` documents are collected to the driver. Null labels
    and unknown ids are ignored, and duplicate ids count once. With no labels, every score is 0.5.
    """
    features = map_texts(
        "text",
        lambda texts: matrix_to_list_array(_build_feature_matrix(texts)),
        "array<double>",
    )
    sample_df = sample_labelled_docs(docs, labels, features, max_training_rows, seed)
    train_table = sample_df.toArrow().sort_by("ticket")
    feature_matrix = as_matrix(train_table["example"], len(document_statistics([b""])))
    return QualityModel(
        BoostedTrees.fit(feature_matrix, train_table["label"].to_numpy(), seed)
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Fit a model on ``labels`` and keep the rows that score at least ``min_score``.

    Null text is scored as empty, and long text is not truncated. Duplicate rows are kept or dropped
    together, empty input returns no rows, and all columns pass through unchanged.
    """
    return docs.where(fit_quality_model(docs, labels).score("text") >= min_score)


def document_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Compute length, character class and repetition features without using word lists.

    Ratios with a zero denominator are 0.
    """
    words = Words(texts, LOWER_CASE)
    lines = Words(texts, _LINE_RULE)
    sizes = np.array([len(text) for text in texts], np.int64)
    n_bytes, n_words, n_lines = (
        np.maximum(n, 1) for n in (sizes, words.counts, lines.counts)
    )
    hashes = words.hashes()
    prev_hashes = np.where(run_starts(words.owners), 0, np.roll(hashes, 1))
    repeated_words, top_word_repeats = _count_repeats(words, hashes)
    repeated_bigrams, top_bigram_repeats = _count_repeats(
        words, combine(prev_hashes, hashes)
    )
    repeated_lines, _ = _count_repeats(lines, lines.hashes())
    byte_counts = np.array([_count_byte_classes(text) for text in texts]).T
    return {
        "log_words": np.log1p(words.counts),
        "word_length": words.total(words.lengths) / n_words,
        "words_per_line": words.counts / n_lines,
        "short_words": words.total(words.lengths <= 3) / n_words,
        "long_words": words.total(words.lengths > 20) / n_words,
        "stuttered_words": words.total(hashes == prev_hashes) / n_words,
        "repeated_words": repeated_words / n_words,
        "top_word": top_word_repeats / n_words,
        "repeated_pairs": repeated_bigrams / n_words,
        "top_pair": top_bigram_repeats / n_words,
        "repeated_lines": repeated_lines / n_lines,
        "finished_lines": lines.total(np.isin(lines.last_bytes(), _SENTENCE_ENDS))
        / n_lines,
        **dict(zip([*_BYTE_CLASSES, "controls"], byte_counts / n_bytes, strict=True)),
    }


def _build_feature_matrix(texts: list[bytes]) -> np.ndarray:
    return np.column_stack(list(document_statistics(texts).values()))


def _count_byte_classes(text: bytes) -> np.ndarray:
    classes = np.frombuffer(text.translate(_CLASS_OF_BYTE), np.uint8)
    return np.bincount(classes, minlength=len(_BYTE_CLASSES) + 1)


def _count_repeats(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicate ``hashes`` per text, both in total and for the most frequent hash.

    First occurrences are not counted.
    """
    keys = np.sort((words.owners << 40) | (hashes >> 24).view(np.int64))
    first_indices = np.flatnonzero(run_starts(keys))
    repeats = np.diff(first_indices, append=len(keys)) - 1
    n_distinct = np.diff(np.searchsorted(first_indices, words.bounds))
    max_repeats = np.zeros(len(n_distinct), np.int64)
    non_empty = n_distinct > 0
    max_repeats[non_empty] = np.maximum.reduceat(
        repeats, lengths_to_offsets(n_distinct[non_empty])[:-1]
    )
    return words.counts - n_distinct, max_repeats
