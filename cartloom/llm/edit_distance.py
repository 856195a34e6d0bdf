"""Exact checks for whether two texts are within a given edit distance."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

# Number of matching characters needed to anchor a common substring in the greedy alignment.
_ANCHOR_LENGTH = 10
# With a narrower initial band, failed attempts cost more time than the band saves.
_INITIAL_BAND_WIDTH = 8192
_MIN_STRIDE = 32
_WORD_BITS = 64
# Approximate number of band cells that a batch of pairs holds in memory at a time.
_BATCH_CELLS = 1 << 22


def within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``.

    A greedy alignment is the fast path that accepts most similar texts. The rest use banded dynamic
    programming (DP), doubling the band width until it covers the distance or reaches ``max_edits``.
    """
    shorter, longer = sorted((first, second), key=len)
    len_diff = len(longer) - len(shorter)
    if len_diff > max_edits:
        return False
    prefix_len = _common_prefix_length(longer, 0, shorter, 0, len(shorter))
    longer = longer[prefix_len:]
    shorter = shorter[prefix_len:]
    if len(longer) <= max_edits or _aligns_greedily(longer, shorter, max_edits):
        return True
    band_width = 0
    while band_width < max_edits:
        band_width = min(
            max_edits, max(2 * band_width, 2 * len_diff, _INITIAL_BAND_WIDTH)
        )
        if _within_band(longer, shorter, band_width):
            return True
    return False


def flag_distant_pairs(
    texts: Sequence[str], pairs: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``pairs`` (indices into ``texts``) proven to exceed their ``max_edits``.

    Pairs are processed in vectorized batches while enough remain for that to be faster than
    :func:`within_edit_distance`. Unflagged pairs must still be checked with that function.
    """
    lengths = np.array([len(text) for text in texts])
    len_diffs = lengths[pairs[:, 0]] - lengths[pairs[:, 1]]
    pairs = np.where(len_diffs[:, None] < 0, pairs[:, ::-1], pairs)
    len_diffs = np.abs(len_diffs)
    is_distant = len_diffs > max_edits
    pending = np.flatnonzero(~is_distant)
    pending = pending[np.argsort(-max_edits[pending], kind="stable")]
    while len(pending):
        widths = _WORD_BITS + 2 * max_edits[pending]
        batch_size = min(
            np.count_nonzero(2 * widths >= widths[0]), _BATCH_CELLS // widths[0] or 1
        )
        batch, pending = np.split(pending, [batch_size])
        if _worth_batching(max_edits[batch]):
            text_idx, local_pairs = np.unique(pairs[batch], return_inverse=True)
            symbols = _encode_texts(
                [texts[i] for i in text_idx], _WORD_BITS + max_edits[batch[0]]
            )
            is_distant[batch] = _find_pairs_outside_band(
                symbols, *local_pairs.T, len_diffs[batch], max_edits[batch]
            )
    return is_distant


def _worth_batching(max_edits: np.ndarray) -> bool:
    """Check for enough pairs to amortize NumPy call overhead, which grows with the band width."""
    return len(max_edits) > (2 * _WORD_BITS + max_edits.max(initial=0)) // 3


def _encode_texts(texts: Sequence[str], padding: int) -> np.ndarray:
    """Encode texts as a (position, text) matrix of 1-based symbol ids, padded with zeros."""
    lengths = np.array([len(text) for text in texts])
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    symbol_ids = np.cumsum(np.bincount(code_points) > 0, dtype=np.int32)
    symbols = np.zeros((lengths.max() + padding, len(texts)), np.int32)
    symbols.T[np.arange(len(symbols)) < lengths[:, None]] = symbol_ids[code_points]
    return symbols


def _find_pairs_outside_band(
    symbols: np.ndarray,
    longer_idx: np.ndarray,
    shorter_idx: np.ndarray,
    len_diffs: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Flag pairs that :func:`_within_band` would reject, advancing all pairs 64 DP rows at a time.

    ``corner_score`` is the DP value at row ``top``, column ``left``, and ``deltas`` holds that
    row's positive and negative horizontal deltas from there on. Padding acts as a common suffix,
    so it does not affect the distance.
    """
    is_distant = np.zeros(len(len_diffs), bool)
    active = np.arange(len(len_diffs))
    lower_width = ((max_edits + len_diffs) // 2).max()
    upper_width = ((max_edits - len_diffs) // 2).max()
    n_texts = symbols.shape[1]
    n_symbols = int(symbols.max()) + 1
    deltas = np.zeros((0, 2, len(active)), np.uint8)
    corner_score = np.zeros(len(active), np.int64)
    top = left = 0
    while symbols[top].any() and _worth_batching(max_edits[active]):
        match_masks = np.zeros(n_texts * n_symbols, np.uint64)
        for bit, row in enumerate(symbols[top : top + _WORD_BITS]):
            match_masks[np.arange(n_texts) * n_symbols + row] |= np.uint64(1 << bit)
        top = top + _WORD_BITS
        corner_score = corner_score + _WORD_BITS
        new_deltas = np.zeros(
            (top + upper_width - left - len(deltas), 2, len(active)), np.uint8
        )
        new_deltas[:, 0] = 1
        deltas = np.concatenate([deltas, new_deltas])

        mask_offsets = longer_idx[active] * n_symbols
        active_shorter = shorter_idx[active]
        vp = ~np.zeros(len(active), np.uint64)
        vn = np.zeros(len(active), np.uint64)
        for column, delta in zip(
            symbols[left : top + upper_width], deltas, strict=True
        ):
            hp_carry, hn_carry = delta.astype(np.uint64)
            xv = match_masks.take(mask_offsets + column.take(active_shorter)) | vn
            xv_with_carry = xv | hn_carry
            d0 = (((xv_with_carry & vp) + vp) ^ vp) | xv_with_carry
            hp, hn = vn | ~(d0 | vp), d0 & vp
            delta[0], delta[1] = hp >> _WORD_BITS - 1, hn >> _WORD_BITS - 1
            hp, hn = hp << 1 | hp_carry, hn << 1 | hn_carry
            vp, vn = hn | ~(xv | hp), xv & hp

        signed_deltas = (deltas[:, 0] - deltas[:, 1]).view(np.int8)
        before_diagonal = (
            np.arange(left, top + upper_width)[:, None] < top - len_diffs[active]
        )
        in_band = (
            corner_score + (signed_deltas * before_diagonal).sum(axis=0)
            <= max_edits[active]
        )
        is_distant[active[~in_band]] = True
        shift = max(top - lower_width, 0) - left
        corner_score = (corner_score + signed_deltas[:shift].sum(axis=0))[in_band]
        left = left + shift
        active = active[in_band]
        deltas = deltas[shift:].compress(in_band, axis=2)
    return is_distant


def _within_band(longer: str, shorter: str, max_edits: int) -> bool:
    """Check that the distance is at most ``max_edits`` with banded bit-parallel DP (Myers, 1999).

    ``vp``/``vn`` and ``hp``/``hn`` are bit vectors of the positive/negative vertical and horizontal
    deltas, and ``d0`` marks zero diagonal deltas. They cover rows ``top`` to ``bottom``, and
    ``corner_score`` is the DP value just above them. Values never decrease along the diagonal
    ending in the final cell, which allows an early exit for distant texts.
    """
    len_diff = len(longer) - len(shorter)
    slack = (max_edits - len_diff) // 2
    stride = max(max_edits // 4, _MIN_STRIDE)
    match_masks = {}
    top = bottom = corner_score = vp = vn = 0
    for start in range(0, len(shorter), stride):
        end = min(start + stride, len(shorter))
        shift = max(start - slack, 0) - top
        corner_score += _column_delta(vp, vn, shift)
        top = top + shift
        vp = vp >> shift
        vn = vn >> shift
        match_masks = defaultdict(
            int, {key: mask >> shift for key, mask in match_masks.items() if mask}
        )
        for char in longer[bottom : end + len_diff + slack]:
            row_bit = 1 << (bottom - top)
            match_masks[char] |= row_bit
            vp, bottom = vp | row_bit, bottom + 1
        band_mask = (1 << (bottom - top)) - 1
        for char in shorter[start:end]:
            xv = match_masks[char] | vn
            d0 = (((xv & vp) + vp) ^ vp) | xv
            hp = (vn | (d0 | vp) ^ band_mask) << 1 | 1
            hn = (d0 & vp) << 1
            vp = (hn | (d0 | hp) ^ band_mask) & band_mask
            vn = xv & hp
        corner_score += end - start
        if corner_score + _column_delta(vp, vn, end + len_diff - top) > max_edits:
            return False
    return True


def _column_delta(vp: int, vn: int, n_rows: int) -> int:
    """Sum the first ``n_rows`` vertical deltas of a DP column."""
    row_mask = (1 << n_rows) - 1
    return (vp & row_mask).bit_count() - (vn & row_mask).bit_count()


def _aligns_greedily(first: str, second: str, max_edits: int) -> bool:
    """Return whether a greedy alignment on common substrings costs at most ``max_edits``."""
    i = j = edits = 0
    while edits <= max_edits:
        prefix_len = _common_prefix_length(
            first, i, second, j, min(len(first) - i, len(second) - j)
        )
        i, j = i + prefix_len, j + prefix_len
        for next_i in range(
            i,
            min(len(first) - _ANCHOR_LENGTH, i + max_edits - edits),
            _ANCHOR_LENGTH // 2,
        ):
            next_j = second.find(
                first[next_i : next_i + _ANCHOR_LENGTH],
                j,
                j + 2 * (next_i - i) + 4 * _ANCHOR_LENGTH,
            )
            if next_j >= 0:
                break
        else:
            return edits + max(len(first) - i, len(second) - j) <= max_edits
        while next_i > i and next_j > j and first[next_i - 1] == second[next_j - 1]:
            next_i, next_j = next_i - 1, next_j - 1
        edits += max(next_i - i, next_j - j)
        i, j = next_i, next_j
    return False


def _common_prefix_length(first: str, i: int, second: str, j: int, max_len: int) -> int:
    """Return the common prefix length of ``first[i:]`` and ``second[j:]``, up to ``max_len``."""
    length, step = 0, 1
    while step:
        end = length + step
        if (
            end <= max_len
            and first[i + length : i + end] == second[j + length : j + end]
        ):
            length, step = end, 2 * step
        else:
            step //= 2
    return length
