"""Tests for vectorised word tokenisation and hashing."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from cartloom.llm.arrays import window_hashes, window_minima
from cartloom.llm.words import (
    ALPHANUMERIC,
    BLOCK_BYTES,
    VERBATIM,
    Words,
    iter_text_blocks,
)
from tests.llm import brute_force

TEXTS = st.lists(st.text("abAB é漢🙂\n\x0b\x00. ", max_size=40), max_size=6)


@given(TEXTS)
def test_hashes_match_iff_words_match(texts):
    tokenizers = {
        VERBATIM: brute_force.spaced_words,
        ALPHANUMERIC: brute_force.plain_words,
    }
    for rule, tokenize in tokenizers.items():
        words = Words([text.encode() for text in texts], rule)
        expected = [word for text in texts for word in tokenize(text)]
        assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
        hashes = words.hashes().tolist()
        assert (
            len(set(zip(expected, hashes, strict=True)))
            == len(set(expected))
            == len(set(hashes))
        )


def test_long_word_hash_depends_on_chunk_order():
    assert (
        len(set(Words([b"aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa"], VERBATIM).hashes())) == 2
    )


@given(TEXTS)
def test_spans_use_code_point_offsets_and_respect_text_boundaries(texts):
    words = Words([text.encode() for text in texts], VERBATIM)
    for text, spans in zip(
        texts, words.spans(np.ones(len(words), bool)).to_pylist(), strict=True
    ):
        expected = re.findall(r"[^ \t-\r](?:.*[^ \t-\r])?", text, re.DOTALL)
        assert [text[span["start"] : span["end"]] for span in spans] == expected


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_sliding_window_hashes_and_minima(values, width):
    array = np.array(values, np.uint64)
    windows = brute_force.word_ngrams(values, width)
    assert window_minima(array, width).tolist() == [min(window) for window in windows]
    hashes = window_hashes(array, width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_blocks_contain_each_text_exactly_once():
    texts = ["a", None, "b" * 3 * BLOCK_BYTES, "", "c"]
    blocks = list(iter_text_blocks(pa.array(texts)))
    assert len(blocks) > 1
    assert [text.decode() for _, block in blocks for text in block] == [
        t or "" for t in texts
    ]
    assert list(iter_text_blocks(pa.array([], pa.string()))) == []
