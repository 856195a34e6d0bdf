"""State tables bucketed by key, so a batch reads and rewrites only the affected buckets.

A table is a set of Parquet directories, a few per hash bucket. When the buckets grow too large,
the table is rehashed into several times as many buckets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.sources.scratch import materialize_counted
from cartloom.sources.store import BUCKET, Snapshot, TableStore, Transaction

ROWS_PER_BUCKET = 200_000
_BUCKET_GROWTH_FACTOR = 4
_MAX_PARTS_PER_BUCKET = 8
_MAX_BROADCAST_KEYS = 2_000_000
# Pre-filtering the state is only worthwhile if it selects at most this fraction of the rows.
_MAX_SELECTED_FRACTION = 1 / 4
# For large state, selectivity is first estimated from the hashes with this many leading zero bits.
_PROBE_BITS = 6


class BucketedState:
    """The buckets of table ``name`` that ``keys`` hash to, using all columns of ``keys``.

    Before its first batch the table is empty and has the schema of ``like``.
    """

    def __init__(
        self, txn: Transaction, name: str, keys: DataFrame, like: DataFrame
    ) -> None:
        self._draft = txn
        self._name = name
        self._key = keys.columns
        self._keys = keys
        self._buckets = _find_affected_buckets(txn, name, keys)
        self._n_stored = txn.tables[name].rows if name in txn.tables else 0
        self.rows = (
            _read_buckets(txn, name, self._buckets)
            if name in txn.tables
            else like.limit(0)
        )
        """All rows in the affected buckets, including those whose keys are not in the batch."""

    def narrow(self, *dfs: DataFrame) -> list[DataFrame]:
        """Pre-filter each DataFrame, keeping at least the rows with keys in both state and batch.

        Only key hashes are shuffled. If too many keys match, the inputs are returned unfiltered.
        """
        if not self._n_stored:
            return [df.limit(0) for df in dfs]
        key_hash = F.xxhash64(*self._key)
        stored, incoming = (
            df.select(key_hash.alias("_hash")) for df in (self.rows, self._keys)
        )
        max_matches = min(_MAX_BROADCAST_KEYS, _MAX_SELECTED_FRACTION * self._n_stored)
        if self._n_stored > ROWS_PER_BUCKET:
            in_sample = F.shiftrightunsigned("_hash", 64 - _PROBE_BITS) == 0
            sample_matches = stored.where(in_sample).join(
                incoming.where(in_sample).distinct(), "_hash", "semi"
            )
            if sample_matches.count() << _PROBE_BITS > max_matches:
                return list(dfs)
        matched_hashes, n_matches = materialize_counted(
            stored.join(incoming.distinct(), "_hash", "semi")
        )
        if n_matches > max_matches:
            return list(dfs)
        join_condition = key_hash == F.col("_hash")
        return [
            df.join(F.broadcast(matched_hashes), join_condition, "semi") for df in dfs
        ]

    def add(
        self,
        rows: DataFrame,
        n_rows: int = 0,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append ``rows`` for the batch's keys; ``n_rows`` is their count, if known.

        Existing rows are rewritten, using ``compact_fn``, only when a bucket has too many
        directories or the table needs more buckets.
        """
        txn = self._draft
        name = self._name
        rows = rows.toDF(*self.rows.columns)
        if self._grows(self._n_stored + n_rows):
            self._write(
                compact_fn(txn.read(name).union(rows)) if self._n_stored else rows, None
            )
        elif not self._n_stored:
            self.replace(rows)
        elif txn.most_parts(name, self._buckets) >= _MAX_PARTS_PER_BUCKET:
            self.replace(compact_fn(self.rows.union(rows)))
        else:
            txn.append_buckets(name, self._dealt(rows))
            self._deal_anew_if_full()

    def replace(self, rows: DataFrame, n_rows: int = 0) -> None:
        """Overwrite the affected buckets with ``rows``; ``n_rows`` is their count, if known."""
        if self._buckets is None:
            self._grows(n_rows)
        self._write(rows, self._buckets)
        self._deal_anew_if_full()

    def _deal_anew_if_full(self) -> None:
        if self._grows(self._draft.tables[self._name].rows):
            self._write(self._draft.read(self._name), None)

    def _grows(self, n_rows: int) -> bool:
        """Increase the bucket count if ``n_rows`` exceeds the table's capacity.

        Return True if it was increased, in which case the caller must rewrite all buckets.
        """
        over_capacity = (
            n_rows > _bucket_count(self._draft, self._name) * ROWS_PER_BUCKET
        )
        if over_capacity:
            self._draft.notes[f"{self._name}_buckets"] = (
                _BUCKET_GROWTH_FACTOR * n_rows // ROWS_PER_BUCKET
            )
        return over_capacity

    def _dealt(self, rows: DataFrame) -> DataFrame:
        bucketed_df = rows.withColumn(
            BUCKET, _bucket_id_expr(self._draft, self._name, self._key)
        )
        return bucketed_df.hint("rebalance", BUCKET)

    def _write(self, rows: DataFrame, buckets: set[int] | None) -> None:
        self._draft.replace_buckets(self._name, self._dealt(rows), buckets)


class KeyedLookup:
    """A static lookup table, bucketed once by ``key`` for the lifetime of the application."""

    _TABLE = "lookup"

    def __init__(self, df: DataFrame, key: str) -> None:
        with TableStore.scratch(df.sparkSession, self._TABLE).transaction() as txn:
            BucketedState(txn, self._TABLE, df.select(key), like=df).replace(df)
        self._filed, self._key = txn, key

    def for_keys_of(self, batch_df: DataFrame) -> DataFrame:
        """Read only the buckets that can contain matches for the keys in ``batch_df``."""
        buckets = _find_affected_buckets(
            self._filed, self._TABLE, batch_df.select(self._key)
        )
        return _read_buckets(self._filed, self._TABLE, buckets)


def _bucket_count(snapshot: Snapshot, name: str) -> int:
    return snapshot.notes.get(f"{name}_buckets", 1)


def _bucket_id_expr(snapshot: Snapshot, name: str, key: list[str]) -> Column:
    return F.pmod(F.xxhash64(*key), _bucket_count(snapshot, name))


def _find_affected_buckets(
    snapshot: Snapshot, name: str, keys: DataFrame
) -> set[int] | None:
    """Return the bucket IDs for ``keys``, or None (the whole table) if there is only one bucket."""
    if _bucket_count(snapshot, name) == 1:
        return None
    buckets = keys.select(_bucket_id_expr(snapshot, name, keys.columns)).distinct()
    return set(buckets.toArrow()[0].to_pylist())


def _read_buckets(snapshot: Snapshot, name: str, buckets: set[int] | None) -> DataFrame:
    return (
        snapshot.read(name) if buckets is None else snapshot.read_buckets(name, buckets)
    )
