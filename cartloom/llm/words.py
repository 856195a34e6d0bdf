"""Vectorised tokenization and word hashing for blocks of texts, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cartloom.kernels.arrays import as_list_array
from cartloom.llm.arrays import (
    as_struct_array,
    lengths_to_offsets,
    combine,
    run_starts,
    expand_runs,
)

# Process texts in blocks of roughly this size so that the arrays fit in the CPU cache.
BLOCK_BYTES = 1 << 19

WHITESPACE = b" \t\n\v\f\r"
SPANS_SCHEMA = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)

# This byte never occurs in UTF-8.
_SEPARATOR = b"\xff"
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def make_tokenizer_rule(separators: bytes, lower: bool = False) -> bytes:
    """Build a :class:`Words` translation table from ASCII separators, optionally lowercasing A-Z."""
    table = bytes(_SEPARATOR[0] if code in separators else code for code in range(256))
    return table.lower() if lower else table


VERBATIM = make_tokenizer_rule(WHITESPACE)
LOWER_CASE = make_tokenizer_rule(WHITESPACE, lower=True)
ALPHANUMERIC = make_tokenizer_rule(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower=True
)


class Words:
    """Tokenized UTF-8 texts in a flat layout: text i has the words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes], rule: bytes) -> None:
        self._data = np.frombuffer(
            _SEPARATOR.join([b"", *texts, _SEPARATOR * 8]).translate(rule), np.uint8
        )
        self._origins = (
            lengths_to_offsets(np.array([len(text) + 1 for text in texts], np.int64))
            + 1
        )
        in_word = self._data != _SEPARATOR[0]
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self._starts
        self.bounds = np.searchsorted(self._starts, self._origins)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``stem_bytes`` bytes."""
        lengths = np.minimum(self.lengths, stem_bytes) if stem_bytes else self.lengths
        hashes = self._chunk_hashes(self._starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        run_idx, chunk_idx = expand_runs((lengths[long_words] - 1) // 8)
        word_idx = long_words[run_idx]
        byte_offset = 8 * (chunk_idx + 1)
        tail_hashes = self._chunk_hashes(
            self._starts[word_idx] + byte_offset, lengths[word_idx] - byte_offset
        )
        np.add.at(hashes, word_idx, tail_hashes)
        return hashes

    def last_bytes(self) -> np.ndarray:
        """Return the last byte of each word."""
        return self._data[self._starts + self.lengths - 1]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values or flags for each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words in any range ``starts[i]:ends[i]``."""
        size = len(self) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(deltas[:-1]) > 0

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's maximal spans of words set in ``mask``, with offsets, as ``SPANS_SCHEMA``."""
        word_idx = np.flatnonzero(mask)
        is_span_start = run_starts(
            word_idx - np.arange(len(word_idx)), self.owners[word_idx]
        )
        first = word_idx[is_span_start]
        last = word_idx[np.roll(is_span_start, -1)]
        text_idx = self.owners[first]
        offsets = np.stack(
            [
                self._origins[text_idx],
                self._starts[first],
                self._starts[last] + self.lengths[last],
            ]
        )
        if len(word_idx):
            continuation_bytes = np.flatnonzero((self._data & 0xC0) == 0x80)
            offsets -= np.searchsorted(continuation_bytes, offsets)
        spans = as_struct_array(
            first_word=first - self.bounds[text_idx],
            end_word=last + 1 - self.bounds[text_idx],
            start=offsets[1] - offsets[0],
            end=offsets[2] - offsets[0],
        )
        return as_list_array(spans, np.bincount(text_idx, minlength=len(self.counts)))

    def _chunk_hashes(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes at each start offset, combined with the word's remaining length."""
        chunks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        return combine(
            remaining, chunks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_text_blocks(column: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Split a column into blocks of whole texts, yielding each block's row slice and texts."""
    block_ids = (
        np.cumsum(pc.binary_length(column).fill_null(0).to_numpy() + 1) // BLOCK_BYTES
    )
    for start, end in pairwise([*np.flatnonzero(run_starts(block_ids)), len(column)]):
        yield slice(start, end), as_bytes(column[start:end])


def map_texts(
    text: Column | str,
    kernel: Callable[[list[bytes]], pa.Array],
    result_type: DataType | str,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF; it takes a block of texts and returns one value per text."""

    def map_blocks(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts) for _, texts in iter_text_blocks(column)]
        )

    return F.arrow_udf(map_blocks, result_type)(text)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return map_texts(
        text, lambda texts: pa.array(Words(texts, VERBATIM).counts), "bigint"
    )
