"""Hashing and ragged-array arithmetic for the NumPy code that runs inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """An unsigned 64-bit hash of each ordered pair of whole numbers."""
    mixed = first.astype(np.uint64, copy=False) * _GOLDEN_GAMMA + second.astype(
        np.uint64, copy=False
    )
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive entries."""
    return _reduce_windows(hashes, width, combine)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive entries."""
    return _reduce_windows(values, width, np.minimum)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry of runs of the given lengths, the number of its run and its place in it."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - lengths_to_offsets(lengths)[run]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it; the first row does."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; faster on hashes than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The probabilities that the given log-odds stand for."""
    return 0.5 + 0.5 * np.tanh(np.asarray(logits, np.float64) / 2)


def as_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns of equal length as one column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def rows_as_binary(matrix: np.ndarray) -> pa.Array:
    """The bytes of each row."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def binary_as_rows(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The inverse of :func:`rows_as_binary`, for one or more rows."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _reduce_windows(values: np.ndarray, width: int, merge: np.ufunc) -> np.ndarray:
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = merge(values[:-step], values[step:])
        reach += step
    return values
