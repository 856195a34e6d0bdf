"""Detect corpus passages that overlap with benchmark questions and answers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.kernels.arrays import as_list_array
from cartloom.llm.arrays import as_struct_array
from cartloom.llm.automaton import WindowAutomaton
from cartloom.llm.frames import document_key, pack_rows, totals, unpack_rows
from cartloom.llm.words import ALPHANUMERIC, SPANS_SCHEMA, Words, as_bytes, map_texts
from cartloom.operators.frames import union_all
from cartloom.sources.scratch import materialize, materialize_measured, workspace

# An automaton uses about 30 bytes of memory per byte of benchmark text.
AUTOMATON_TEXT_BYTES = 8 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the ``fields`` of ``benchmark`` items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
    is ``window`` consecutive words of a field, or the entire field if it is shorter. Adds the
    columns ``n_words``, ``n_hit`` (matched word count), ``item_ids`` (matched items, sorted) and
    ``spans`` (matched word ranges with their offsets in the original text).

    All n-grams go into one Aho-Corasick automaton, so the corpus is scanned once without a shuffle.
    A benchmark larger than ``automaton_text_bytes`` is split into partitions of about that size,
    which are scanned sequentially with the same result.

    Null and empty texts, on either side, have no words and match nothing. Duplicate documents get
    the same result. Rows sharing an ``item_id`` form one item; an item with a null id still matches
    but is omitted from ``item_ids``. Long texts are not truncated. An empty corpus yields no rows,
    and an empty benchmark yields no matches. Other columns pass through unless an added column has
    the same name.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    with workspace(docs.sparkSession) as scratch:
        texts = benchmark.select(
            "item_id", F.explode(F.array(*fields)).alias("text")
        ).distinct()
        items, metrics = materialize_measured(
            texts.where(F.length("text") > 0), size=F.sum(F.octet_length("text"))
        )
        n_partitions = math.ceil((metrics["size"] or 1) / automaton_text_bytes)
        if n_partitions == 1:
            scanned = pack_rows(docs, found=_scan(items, window)).select(
                "row", "found.*"
            )
        else:
            hits = scratch.result(
                _scan_benchmark_partitions(docs, items, window, n_partitions)
            )
            no_hits = _scan(items.limit(0), window)
            scanned = pack_rows(docs, key=document_key(), nothing=no_hits).join(
                hits, "key", "left"
            )
            filled = {
                name: F.coalesce(name, f"nothing.{name}")
                for name in ("spans", "item_ids")
            }
            scanned = scanned.withColumns(
                {**filled, "n_words": F.col("nothing.n_words")}
            )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    item_ids = F.array_sort(F.array_distinct(F.array_compact("item_ids")))
    return unpack_rows(scanned, "n_words", "spans", n_hit=n_hit, item_ids=item_ids)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` with no :func:`find_contamination` matches, unchanged."""
    packed = pack_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    return unpack_rows(find_contamination(packed, benchmark, window).where("n_hit = 0"))


def _scan(items: DataFrame, window: int) -> Column:
    """Build an automaton from ``items`` and return a column of its matches in ``text``.

    ``items`` is collected to the driver, so the caller must check its size first.
    """
    table = items.toArrow()
    automaton = WindowAutomaton(Words(as_bytes(table["text"]), ALPHANUMERIC), window)
    id_type = items.schema["item_id"].dataType.simpleString()
    return map_texts(
        "text",
        partial(_scan_block, automaton, table["item_id"].combine_chunks()),
        f"n_words bigint, spans {SPANS_SCHEMA}, item_ids array<{id_type}>",
    )


def _scan_block(
    automaton: WindowAutomaton, item_ids: pa.Array, texts: list[bytes]
) -> pa.Array:
    words = Words(texts, ALPHANUMERIC)
    starts, ends, pattern_ids = automaton.find(words)
    text_idx, item_idx = automaton.items_by_text(words.owners[starts], pattern_ids)
    return as_struct_array(
        n_words=words.counts,
        spans=words.spans(words.covered(starts, ends)),
        item_ids=as_list_array(
            item_ids.take(item_idx), np.bincount(text_idx, minlength=len(texts))
        ),
    )


def _scan_benchmark_partitions(
    docs: DataFrame, items: DataFrame, window: int, n_partitions: int
) -> DataFrame:
    """Return merged ``spans`` and ``item_ids`` for documents matching any benchmark partition."""
    hits = []
    for partition_id in range(n_partitions):
        matches = _scan(
            items.where(F.pmod(F.xxhash64("text"), n_partitions) == partition_id),
            window,
        )
        scanned = docs.select(document_key().alias("key"), F.inline(F.array(matches)))
        hits.append(materialize(scanned.where(F.size("spans") > 0).distinct()))
    return totals(
        union_all(hits),
        "key",
        spans=_merge_spans(F.flatten(F.collect_list("spans"))),
        item_ids=F.flatten(F.collect_list("item_ids")),
    )


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge overlapping or adjacent ones."""

    def merge_span(merged: Column, span: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        extended = last.withField("end", F.greatest(last.end, span.end)).withField(
            "end_word", F.greatest(last.end_word, span.end_word)
        )
        return F.when(
            span.first_word <= last.end_word,
            F.array_append(F.slice(merged, 1, F.size(merged) - 1), extended),
        ).otherwise(F.array_append(merged, span))

    return F.aggregate(F.array_sort(spans), F.array().cast(SPANS_SCHEMA), merge_span)
