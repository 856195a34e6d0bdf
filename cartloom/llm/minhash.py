"""Near-duplicate detection by the Jaccard similarity of word shingles."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.arrays import (
    as_struct_array,
    lengths_to_offsets,
    combine,
    rows_as_binary,
    run_starts,
    expand_runs,
    window_hashes,
)
from cartloom.llm.banding import BLOCK_BYTES, find_similar_groups
from cartloom.llm.frames import document_key, pack_rows, unpack_rows
from cartloom.llm.words import LOWER_CASE, Words, map_texts
from cartloom.operators.ranking import top_n_per_group
from cartloom.operators.sampling import DEFAULT_SEED


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and the Jaccard similarity threshold for near duplicates.

    A text is represented by its set of ``shingle_words``-word shingles, split on ASCII whitespace
    and with A-Z lowercased. A shorter text forms a single shingle. With the default bands, the
    false negative rate at a similarity of exactly 0.8 is about one in a million.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 5
    seed: int = DEFAULT_SEED

    sample_type = np.uint16

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def n_hashes(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_size

    @property
    def min_agreement(self) -> float:
        """Minimum signature agreement to verify a pair: six standard deviations below threshold."""
        return self.threshold - 6 * math.sqrt(
            self.threshold * (1 - self.threshold) / self.n_hashes
        )

    def sketch(self, text: Column) -> Column:
        """Return the shingle set's size ``n_shingles``, 128-bit ``digest`` and ``signature``."""
        schema = "n_shingles bigint, digest binary, signature binary"
        return map_texts(text, self.sketch_block, schema)

    def sketch_block(self, texts: list[bytes]) -> pa.StructArray:
        """Compute :meth:`sketch` for in-memory texts."""
        shingles, sizes = _shingle_sets(Words(texts, LOWER_CASE), self.shingle_words)
        non_empty = sizes > 0
        starts = lengths_to_offsets(sizes[non_empty])[:-1]
        digests = np.zeros((len(texts), 2), np.uint64)
        for half, hashes in enumerate([shingles, combine(shingles >> 32, shingles)]):
            digests[non_empty, half] = np.add.reduceat(hashes, starts)
        signatures = np.zeros((len(texts), self.n_hashes), self.sample_type)
        signatures[non_empty] = self._minima(shingles.astype(np.uint32), starts).T
        return as_struct_array(
            n_shingles=sizes,
            digest=pc.if_else(non_empty, rows_as_binary(digests), None),
            signature=rows_as_binary(signatures),
        )

    def prepare(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the text's full set of unhashed shingles."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def confirm(self, first: set, second: set) -> bool:
        """Return whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        intersection_size = len(first & second)
        union_size = len(first) + len(second) - intersection_size
        return (
            intersection_size * self._ratio.denominator
            >= union_size * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(str(self.threshold))

    def _minima(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each set's minimum under each universal hash function ``a * x + b``."""
        hash_params = np.random.default_rng(self.seed).integers(
            2**32, size=(self.n_hashes, 2), dtype=np.uint32
        )
        min_hashes = np.empty((self.n_hashes, len(starts)), np.uint32)
        hashed = np.empty_like(shingles)
        for row, (multiplier, offset) in zip(min_hashes, hash_params, strict=True):
            np.multiply(shingles, multiplier | 1, out=hashed)
            hashed += offset
            np.minimum.reduceat(hashed, starts, out=row)
        return min_hashes


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Cluster near-duplicate documents with MinHash LSH.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row. Documents
    match if their Jaccard similarity meets the threshold; every match is verified on the full
    shingle sets. ``component_id`` is the smallest id in the connected component, and the document
    with that id is marked ``kept``.

    Texts that are null or have no words match nothing. Duplicate rows get the same result.
    ``component_id`` is null only if every id in the component is null. Long texts are not
    truncated, empty input yields no rows, and other columns are ignored.
    """
    groups = _with_kept_flag(
        find_similar_groups(docs, minhash, ["n_shingles"], block_bytes)
    )
    return groups.select("key.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicates`, with duplicate rows removed."""
    canonical = _with_kept_flag(find_similar_groups(docs, minhash, [])).where("kept")
    deduplicated = top_n_per_group(
        pack_rows(docs, key=document_key()), ["key"], ["key.text_hash"], 1
    )
    return unpack_rows(
        deduplicated.join(canonical.select("key").distinct(), "key", "semi")
    )


def _with_kept_flag(groups: DataFrame) -> DataFrame:
    return groups.withColumn(
        "kept", F.col("key.doc_id").eqNullSafe(F.col("component_id"))
    )


def _shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the count per text."""
    padded = np.zeros(len(words) + len(words.counts) * width, np.uint64)
    padded[np.arange(len(words)) + words.owners * width] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_idx, offset = expand_runs(counts)
    shingles = window_hashes(padded, width)[
        words.bounds[text_idx] + text_idx * width + offset
    ]
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    distinct_mask = run_starts(shingles, text_idx)
    return shingles[distinct_mask], np.bincount(
        text_idx[distinct_mask], minlength=len(counts)
    )
