"""Bloom filtering to drop non-matching rows before a join shuffles them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the broadcast filter, regardless of the number of keys.
SIEVE_WORDS = 1 << 19
# Offsets of the 6-bit hash segments that determine which bits a key sets in its word.
_HASH_BIT_OFFSETS = (40, 46, 52)


def apply_bloom_filter(
    rows: DataFrame, key: Column | str, wanted: DataFrame
) -> DataFrame:
    """Keep the ``rows`` whose ``key`` may be in the single-column DataFrame ``wanted``.

    The Bloom filter does not shuffle ``rows``, but it allows false positives, so an exact join must
    follow. The false positive rate rises beyond a few million keys. There are no false negatives.
    """
    word_index, mask = _place(wanted[0])
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word_index, mask = _place(F.col(key) if isinstance(key, str) else key)
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _place(key: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for ``key``."""
    key_hash = F.xxhash64(key.cast("string"))
    one = F.lit(1).cast("bigint")
    bit_indices = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_BIT_OFFSETS
    )
    masks = (F.call_function("shiftleft", one, bit_index) for bit_index in bit_indices)
    return F.pmod(key_hash, SIEVE_WORDS), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )
