"""Exact substring deduplication: remove passages that occur more than once in a corpus.

Repeated passages are the deep nodes of a suffix tree (see :mod:`cartloom.llm.suffix_trees`). Two
lossless optimisations keep the tree small:

* Each window of words is anchored at its minimum-hash shingle (winnowing; Schleimer et al., 2003),
  and consecutive windows that share an anchor form a *segment*. Identical windows have the same
  anchor, so a segment with a unique anchor would only add singleton leaves and is skipped.
* Identical segments are deduplicated and inserted once, with a ``piece`` id and a ``repeated`` flag.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.arrays import (
    as_struct_array,
    combine,
    run_starts,
    expand_runs,
    window_hashes,
    window_minima,
)
from cartloom.llm.frames import document_key, pack_rows, totals, unpack_rows
from cartloom.llm.suffix_trees import find_repeated_suffixes
from cartloom.llm.words import SPANS_SCHEMA, VERBATIM, Words, iter_text_blocks
from cartloom.sources.scratch import materialize, materialize_measured, workspace

# Building a subtree takes about 120 bytes of memory per suffix.
SUBTREE_SUFFIXES = 500_000

# A segment's windows must fit in a 32-bit mask, one bit each.
_MAX_SEGMENT_WINDOWS = 24
_SEGMENT_SCHEMA = "anchor bigint, content bigint, first int, windows int"
_SEGMENT_KEY = ["anchor", "content"]


def remove_repeats(
    docs: DataFrame, min_words: int = 50, subtree_suffixes: int = SUBTREE_SUFFIXES
) -> DataFrame:
    """Remove repeated passages, adding ``repeats``, ``kept_text``, ``n_words`` and ``n_removed``.

    Words are split on ASCII whitespace and compared verbatim. A word is removed if it lies in a
    window of ``min_words`` words that also occurs at another position, in any document. Every
    occurrence is removed. ``repeats`` holds the maximal spans of removed words with their offsets,
    and ``kept_text`` holds the remaining text.

    A null text has no words and an empty ``kept_text``. A duplicate row counts as another occurrence
    of its text. Ids may be null or non-unique. Long texts are not truncated, and empty input returns
    no rows. Other columns pass through, unless their names collide with an added column.
    """
    if min_words < 1:
        raise ValueError("a repeat needs at least one word")
    keyed_docs = docs.select(document_key().alias("key"), "text")
    with workspace(docs.sparkSession) as scratch:
        schema = (
            f"key {keyed_docs.schema['key'].dataType.simpleString()}, {_SEGMENT_SCHEMA}"
        )
        all_segments = materialize(
            keyed_docs.mapInArrow(partial(_split_into_segments, min_words), schema)
        )
        shared_anchors = (
            all_segments.groupBy("anchor").count().where("count > 1").select("anchor")
        )
        segments = materialize(
            all_segments.join(materialize(shared_anchors), "anchor", "semi")
        )
        scratch.release(all_segments)

        distinct_segments, metrics = materialize_measured(
            _deduplicate_segments(segments), suffixes=F.sum("windows")
        )
        texts = materialize(
            _extract_segment_texts(keyed_docs, distinct_segments, min_words)
        )
        matches = find_repeated_suffixes(
            texts, metrics["suffixes"] or 0, min_words, subtree_suffixes
        )
        masks = matches.groupBy("piece").agg(
            F.expr("bit_or(shiftleft(1, offset))").alias("mask")
        )
        masks = (
            materialize(masks)
            .join(distinct_segments, "piece")
            .select(*_SEGMENT_KEY, "mask")
        )
        doc_masks = segments.join(masks, _SEGMENT_KEY).groupBy("key")
        doc_masks = scratch.result(
            doc_masks.agg(F.collect_set(F.struct("first", "mask")).alias("marks"))
        )

    marked_docs = pack_rows(docs, key=document_key()).join(doc_masks, "key", "left")
    cleaned = marked_docs.select(
        "row",
        _remove_marked_windows(F.col("row.text"), F.col("marks"), min_words).alias(
            "cut"
        ),
    )
    return unpack_rows(
        cleaned.select("row", "cut.*"), "n_words", "n_removed", "repeats", "kept_text"
    )


def _split_into_segments(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each text's windows into segments; ``first`` is the offset of a segment's first window."""
    shingles_per_window = min(_MAX_SEGMENT_WINDOWS, math.ceil(2 * min_words / 3))
    for batch in batches:
        for rows, texts in iter_text_blocks(batch["text"]):
            words = Words(texts, VERBATIM)
            shingles = window_hashes(
                words.hashes(), min_words - shingles_per_window + 1
            )
            text_idx, offset = expand_runs(np.maximum(words.counts - min_words + 1, 0))
            window_idx = words.bounds[text_idx] + offset
            anchor = window_minima(shingles, shingles_per_window)[window_idx]
            anchor_expired = shingles[window_idx - 1] == anchor
            starts = np.flatnonzero(run_starts(anchor, text_idx) | anchor_expired)
            n_windows = np.diff(starts, append=len(window_idx))
            hashes = window_hashes(shingles, shingles_per_window)
            # A segment's first and last windows together cover all its words.
            content_hash = combine(
                hashes[window_idx[starts]], hashes[window_idx[starts] + n_windows - 1]
            )
            yield pa.record_batch(
                {
                    "key": batch["key"][rows].take(text_idx[starts]),
                    "anchor": anchor[starts].view(np.int64),
                    "content": combine(content_hash, n_windows).view(np.int64),
                    "first": offset[starts].astype(np.int32),
                    "windows": n_windows.astype(np.int32),
                }
            )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep one occurrence of each distinct segment and assign it a unique ``piece`` id."""
    distinct = segments.groupBy(_SEGMENT_KEY).agg(
        (F.count("*") > 1).alias("repeated"),
        F.min(F.struct("key", "first", "windows")).alias("occurrence"),
    )
    segment_id = F.monotonically_increasing_id().alias("piece")
    return distinct.select(segment_id, *_SEGMENT_KEY, "repeated", "occurrence.*")


def _extract_segment_texts(
    keyed_docs: DataFrame, segments: DataFrame, min_words: int
) -> DataFrame:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_blocks(batch["text"]):
                text_idx, spans = _flatten(batch["wanted"][rows])
                words = [text.split() for text in texts]
                ranges = (spans.field(name).to_pylist() for name in ("first", "end"))
                segment_texts = [
                    b" ".join(words[i][first:end])
                    for i, first, end in zip(text_idx, *ranges)
                ]
                yield pa.record_batch(
                    [
                        spans.field("piece"),
                        spans.field("repeated"),
                        pa.array(segment_texts, pa.binary()),
                    ],
                    ["piece", "repeated", "text"],
                )

    end = (F.col("first") + F.col("windows") + min_words - 1).alias("end")
    segment_spans = F.collect_list(F.struct("piece", "repeated", "first", end))
    source_docs = keyed_docs.join(
        totals(segments, "key", wanted=segment_spans), "key"
    ).dropDuplicates(["key"])
    return source_docs.mapInArrow(
        extract, "piece bigint, repeated boolean, text binary"
    )


def _remove_marked_windows(text: Column, doc_masks: Column, min_words: int) -> Column:
    def remove_windows(column: pa.Array, masks: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_marked_windows_in_block(texts, masks[rows], min_words)
                for rows, texts in iter_text_blocks(column)
            ]
        )

    result_schema = (
        f"n_words bigint, n_removed bigint, repeats {SPANS_SCHEMA}, kept_text string"
    )
    return F.arrow_udf(remove_windows, result_schema)(text, doc_masks)


def _remove_marked_windows_in_block(
    texts: list[bytes], doc_masks: pa.ListArray, min_words: int
) -> pa.Array:
    words = Words(texts, VERBATIM)
    text_idx, segments = _flatten(doc_masks)
    masks = segments.field("mask").to_numpy()
    segment_idx, offset = np.nonzero(
        (masks[:, None] >> np.arange(_MAX_SEGMENT_WINDOWS)) & 1
    )
    starts = (
        words.bounds[text_idx[segment_idx]]
        + segments.field("first").to_numpy()[segment_idx]
        + offset
    )
    is_removed = words.covered(starts, starts + min_words)
    repeats = words.spans(is_removed)
    return as_struct_array(
        n_words=words.counts,
        n_removed=words.total(is_removed),
        repeats=repeats,
        kept_text=pa.array(map(_remove_spans, texts, repeats.to_pylist()), pa.string()),
    )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> str:
    """Remove each span from the text, along with one trailing whitespace character."""
    decoded = text.decode(errors="replace")
    starts = [0, *(span["end"] + 1 for span in spans)]
    ends = [*(span["start"] for span in spans), len(decoded)]
    return "".join(decoded[start:end] for start, end in zip(starts, ends, strict=True))


def _flatten(lists: pa.ListArray) -> tuple[np.ndarray, pa.StructArray]:
    """Flatten a list array into parent indices and elements, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return expand_runs(lengths)[0], lists.flatten()
