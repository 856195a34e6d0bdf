"""CGK fingerprints, which embed edit distance into Hamming distance (Chakraborty et al., 2016).

At each step, a random walk over a text emits the current character and uses a random bit to decide
whether to advance. All texts share the same bit for a given step and character, so after an
insertion or deletion two walks differ only until they resynchronize. A fingerprint samples the
output of several such walks.

With many edits the walks diverge permanently, so candidate search uses local landmarks instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.arrays import binary_as_rows, combine, rows_as_binary
from cartloom.llm.banding import find_similar_groups
from cartloom.llm.edit_distance import flag_distant_pairs, within_edit_distance
from cartloom.llm.landmarks import Landmarks
from cartloom.llm.words import as_bytes
from cartloom.operators.sampling import DEFAULT_SEED

# Texts of similar length are embedded together, in blocks of about this many characters.
_BLOCK_CHARACTERS = 1 << 21
_TAPE_LENGTH = 1 << 16
_TICK_BITS = 33


@dataclass(frozen=True)
class EditEmbedding:
    """CGK embedding parameters and the edit distance threshold for near duplicates.

    A fingerprint has ``bands * band_size`` one-byte samples, divided evenly among the ``walks``.
    Two texts are near duplicates if their character-level Levenshtein distance is at most
    ``max_edit_share`` times the length of the longer text.
    """

    walks: int = 4
    bands: int = 16
    band_size: int = 8
    max_edit_share: float = 0.1
    seed: int = DEFAULT_SEED

    sample_type = np.uint8

    def __post_init__(self) -> None:
        if min(self.walks, self.bands, self.band_size) < 1 or self.bands % self.walks:
            raise ValueError(
                "sizes must be positive, and every walk needs the same number of bands"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the binary fingerprint of the full text, or all zeros if it is null or empty."""

        def compute_fingerprints(batch: pa.Array) -> pa.Array:
            return rows_as_binary(self.embed(as_bytes(batch)))

        return F.arrow_udf(compute_fingerprints, "binary")(text)

    def embed(self, texts: list[bytes]) -> np.ndarray:
        """Compute :meth:`fingerprint` for in-memory texts, returning one row per text."""
        samples = np.zeros((len(texts), self.bands * self.band_size), self.sample_type)
        sizes = np.array([len(text) for text in texts])
        pending = np.argsort(-sizes)[: np.count_nonzero(sizes)]
        while len(pending):
            block, pending = np.split(
                pending, [max(_BLOCK_CHARACTERS // sizes[pending[0]], 1)]
            )
            samples[block] = self._embed_block([self.prepare(texts[i]) for i in block])
        return samples

    def prepare(self, text: bytes) -> str:
        """Decode a UTF-8 text, replacing invalid bytes."""
        return text.decode(errors="replace")

    def confirm(self, first: str, second: str) -> bool:
        """Return whether the exact edit distance is within the near-duplicate threshold."""
        max_edits = int(self.max_edit_share * max(len(first), len(second)))
        return within_edit_distance(first, second, max_edits)

    def rule_out(self, texts: Sequence[str], pairs: np.ndarray) -> np.ndarray:
        """Flag the ``pairs`` (indices into ``texts``) that are certain to fail :meth:`confirm`."""
        max_lens = np.array([len(text) for text in texts])[pairs].max(axis=1)
        return flag_distant_pairs(
            texts, pairs, (self.max_edit_share * max_lens).astype(np.int64)
        )

    @cached_property
    def _coins(self) -> tuple[np.ndarray, np.ndarray]:
        """Cyclic random bits, stored as steps until the next advance, and per-character offsets."""
        rng = np.random.default_rng([self.seed, 0])
        advances = np.flatnonzero(np.tile(rng.integers(2, size=_TAPE_LENGTH), 2))
        positions = np.arange(_TAPE_LENGTH)
        wait_steps = advances[np.searchsorted(advances, positions)] - positions + 1
        return wait_steps.astype(np.uint32), rng.permutation(_TAPE_LENGTH).astype(
            np.uint32
        )

    @cached_property
    def _reservoirs(self) -> np.ndarray:
        """The steps at which each sample's size-1 reservoir would replace its element.

        The last replacement within a walk is uniformly distributed over it, and walks of similar
        length usually select the same step. The sample index is stored in the high bits.
        """
        rng = np.random.default_rng([self.seed, 1])
        steps = [np.zeros(self.bands * self.band_size)]
        while steps[-1].min() < 2**32:
            steps.append(
                np.minimum((steps[-1] + 1) // rng.random(len(steps[0])), 2**32)
            )
        prefixes = np.arange(len(steps[0]))[:, None] << _TICK_BITS
        return (np.column_stack(steps).astype(np.int64) + prefixes).ravel()

    def _embed_block(self, texts: list[str]) -> np.ndarray:
        lengths = np.array([len(text) for text in texts])
        text_idx = np.arange(len(texts))
        code_points = (
            np.array(texts, f"<U{lengths.max()}")
            .view(np.uint32)
            .reshape(len(texts), -1)
        )
        exit_steps = self._walk(code_points)

        sample_idx = np.arange(self.bands * self.band_size)[:, None]
        walk_idx = sample_idx * self.walks // len(sample_idx)
        prefix = sample_idx << _TICK_BITS
        n_steps = exit_steps[lengths - 1, walk_idx, text_idx]
        step = (
            self._reservoirs[np.searchsorted(self._reservoirs, prefix + n_steps) - 1]
            - prefix
        )
        position = np.zeros(step.shape, np.int64)
        for bit in reversed(range(int(lengths.max()).bit_length())):
            probe = np.minimum(position + (1 << bit), lengths)
            position = np.where(
                exit_steps[probe - 1, walk_idx, text_idx] <= step, probe, position
            )
        return combine(prefix + step, code_points[text_idx, position]).T.astype(
            self.sample_type
        )

    def _walk(self, code_points: np.ndarray) -> np.ndarray:
        """Return the step at which each walk exits each position, shaped (position, walk, text)."""
        wait_steps, char_offsets = self._coins
        offsets = np.ascontiguousarray(char_offsets[code_points % _TAPE_LENGTH].T)
        strides = (2 * np.arange(self.walks, dtype=np.uint32) + 1)[:, None]
        exit_steps = offsets[:, None, :] * strides
        rows = exit_steps.reshape(len(exit_steps), -1)
        steps = np.zeros_like(rows[0])
        wrap_mask = np.full_like(rows[0], _TAPE_LENGTH - 1)
        for row in rows:
            row += steps
            row &= wrap_mask
            steps = np.add(steps, wait_steps.take(row), out=row)
        return exit_steps


class _EditSimilarity:
    """The similarity whose candidates share landmarks and whose links are edited copies."""

    def __init__(self, embedding: EditEmbedding, landmarks: Landmarks) -> None:
        self._embedding = embedding
        self._landmarks = landmarks
        self.bands = landmarks.bands
        self.band_size = landmarks.band_size
        self.sample_type = landmarks.sample_type
        self.min_agreement = landmarks.min_agreement
        self.prepare = embedding.prepare
        self.confirm = embedding.confirm
        self.rule_out = embedding.rule_out

    def sketch(self, text: Column) -> Column:
        """Return a struct of the text's ``digest``, ``fingerprint`` and landmark ``signature``."""

        def compute_signatures(batch: pa.Array) -> pa.Array:
            texts = map(self.prepare, as_bytes(batch))
            return pa.array(
                [self._landmarks.signature(t).tobytes() for t in texts], pa.binary()
            )

        return F.struct(
            text_digest(text).alias("digest"),
            self._embedding.fingerprint(text).alias("fingerprint"),
            F.arrow_udf(compute_signatures, "binary")(text).alias("signature"),
        )


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit MD5 digest for exact matching, treating null as the empty string."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching fingerprint samples; unrelated texts score about 0.1."""

    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        matches = binary_as_rows(left, np.uint8) == binary_as_rows(right, np.uint8)
        return pa.array(matches.mean(axis=1))

    return F.arrow_udf(compute_similarity, "double")(first, second)


def find_edited_copies(
    docs: DataFrame,
    embedding: EditEmbedding = EditEmbedding(),
    landmarks: Landmarks = Landmarks(),
) -> DataFrame:
    """Cluster near-duplicate documents by edit distance.

    Returns ``doc_id``, ``component_id``, ``fingerprint`` and the text's ``digest`` for each input
    row. ``component_id`` is the smallest id in the document's connected component.

    Candidates that share a band of ``landmarks`` are verified by exact edit distance, so there are
    no false positives. With the default bands, recall exceeds 90% even if 10% of the characters are
    edited at random positions. Higher edit rates, or dense and evenly spaced edits, need more bands.

    Null and empty texts are duplicates of each other, and duplicate rows get the same result. Long
    texts are not truncated, empty input yields no rows, and other columns are ignored.
    """
    similarity = _EditSimilarity(embedding, landmarks)
    groups = find_similar_groups(docs, similarity, ["fingerprint", "digest"], lean=True)
    return groups.select("key.doc_id", "component_id", "fingerprint", "digest")
