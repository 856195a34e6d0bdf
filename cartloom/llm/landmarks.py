"""Locality-sensitive hashing (LSH) signatures for texts with a small relative edit distance.

A text is split into equal-length zones. A *landmark* is the character shingle with the minimum hash
in its zone. An edit changes only the shingles that overlap it, so the probability that two texts
share a landmark depends on edit density rather than edit count.

Each band combines one landmark from each third of the text with the approximate text length, so a
common licence or header is not enough for two texts to share a band.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

from cartloom.llm.arrays import combine, run_starts, window_hashes
from cartloom.operators.sampling import DEFAULT_SEED

# Shingle width grows by one character each time the text length doubles, up to this maximum.
_SHINGLE_CHARACTERS = 7
_ZONES_PER_THIRD = 3
# Lengths are bucketed by powers of two on staggered scales, so similar lengths share most buckets.
_SCALES = 8
_BLOCK_HASHES = 1 << 18


@dataclass(frozen=True)
class Landmarks:
    """LSH parameters for selecting the candidate pairs to verify exactly.

    Candidates must share a band and at least ``min_agreement`` of all landmarks. Texts with 10% of
    their characters edited share about a third of their landmarks. More bands improve recall.
    """

    bands: int = 128
    min_agreement: float = 0.1
    seed: int = DEFAULT_SEED

    band_size = 3
    sample_type = np.uint16

    def __post_init__(self) -> None:
        if self.bands < 1:
            raise ValueError("there must be at least one band")

    def signature(self, text: str) -> np.ndarray:
        """Return the landmarks of the full text in band order, or all zeros if it is empty."""
        if not text:
            return np.zeros(self.bands * self.band_size, self.sample_type)
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        log_length = math.log2(len(text))
        rounded = tuple(
            math.floor(log_length + scale / _SCALES) for scale in range(_SCALES)
        )
        length_buckets, bands_by_width = _band_plan(self.bands, rounded)
        samples = np.empty((self.bands, self.band_size), self.sample_type)
        for width, band_mask in bands_by_width.items():
            min_hashes = self._minima(code_points, min(width, len(text)))
            np.copyto(samples, min_hashes, "unsafe", band_mask)
        samples[:, 0] += length_buckets
        return samples.ravel()

    @cached_property
    def _factors(self) -> np.ndarray:
        """Hash function multipliers, each of which selects one landmark per zone."""
        rng = np.random.default_rng([self.seed, 2])
        return rng.integers(2**32, size=(self.bands, 1), dtype=np.uint32) | 1

    def _minima(self, code_points: np.ndarray, width: int) -> np.ndarray:
        """Return the minimum shingle hashes, indexed by band and third of the text.

        Duplicate shingles in a zone are hashed with their occurrence number; otherwise a few edits
        would dominate the signature of a repetitive text.
        """
        zones_per_third = _ZONES_PER_THIRD if width == _SHINGLE_CHARACTERS else 1
        n_zones = self.band_size * zones_per_third
        shingles = window_hashes(code_points.astype(np.uint64), width)
        positions = np.arange(len(shingles))
        zones = (positions * n_zones // len(shingles)).astype(np.uint64)
        shingles = np.sort(zones << 32 | shingles & 0xFFFFFFFF)
        occurrence = positions - np.maximum.accumulate(positions * run_starts(shingles))
        hashes = combine(occurrence, shingles).astype(np.uint32)
        starts = np.minimum(
            -(-np.arange(n_zones) * len(shingles) // n_zones), len(shingles) - 1
        )
        multipliers = self._factors[: math.ceil(self.bands / zones_per_third)]
        block_size = max(_BLOCK_HASHES // len(hashes), 1)
        min_hashes = [
            np.minimum.reduceat(
                multipliers[offset : offset + block_size] * hashes, starts, axis=1
            )
            for offset in range(0, len(multipliers), block_size)
        ]
        return np.concatenate(min_hashes).T.reshape(self.band_size, -1).T[: self.bands]


@cache
def _band_plan(
    bands: int, rounded: tuple[int, ...]
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return each band's length bucket and a mask of the bands that use each shingle width.

    ``rounded`` holds the log2 text length, rounded down on each staggered scale.
    """
    scale = np.arange(bands) % _SCALES
    length_buckets = np.array(rounded)[scale]
    widths = np.clip(
        np.floor(length_buckets - scale / _SCALES), 1, _SHINGLE_CHARACTERS
    ).astype(int)
    bands_by_width = {
        width: (widths == width)[:, None] for width in set(widths.tolist())
    }
    return length_buckets.astype(Landmarks.sample_type), bands_by_width
