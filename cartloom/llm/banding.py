"""Cluster similar documents with LSH banding, without enumerating all pairs in a bucket.

Documents are deduplicated by digest into *nodes*. Nodes whose signatures match across a whole band
share a *bucket*. Two nodes in a bucket are linked if their signatures meet the agreement threshold
and their texts pass exact verification. The connected components are computed in two phases:

1. Compare every node with one pivot from each of its buckets. This takes linear work and merges
   nearly all members of a duplicate cluster, regardless of its size. It is repeated with new pivots
   while the savings outweigh the cost.
2. In buckets that still span several components, compare the nodes outside the largest component
   with the rest, in tiles of bounded size. This ensures no link between components is missed.

With many bands, the same pairs collide in many buckets and signatures approach the texts in size.
The *lean* plan finds the same components with less disk and fewer exact comparisons, but in more
steps: it finds buckets in passes over packed arrays, starts with a single pivot per node, and
shares tiles between buckets with the same pivot. Tiles are prefiltered on signatures alone, so a
text is shuffled only to tiles where it is in a candidate pair. These texts are not persisted: tiles
are prefiltered and verified in passes that each shuffle at most about a quarter of the corpus bytes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial, reduce
from itertools import batched, count, pairwise
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.arrays import binary_as_rows, combine, rows_as_binary, run_starts
from cartloom.llm.frames import compact_partitions, document_key, map_groups, totals
from cartloom.llm.stars import build_star_forest
from cartloom.llm.words import as_bytes
from cartloom.operators.frames import get_parallelism
from cartloom.operators.sampling import seeded_hash
from cartloom.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
    workspace,
)

# Approximate size of the texts and signatures in one block. A tile holds two blocks.
BLOCK_BYTES = 1 << 18
# Pivot rounds use smaller blocks, since each extra block adds only one copy of the pivot.
_PIVOT_BLOCK_FRACTION = 1 / 4
# Approximate cost of another pivot round, in signature comparisons per member.
_PIVOT_ROUND_COST = 1000
_BANDS_PER_PASS = 22
_MEMBERS_PER_PARTITION = 500_000
_PASS_FRACTION = 1 / 4
_LEAST_PASS_BYTES = 1 << 26
# Up to this many keys are broadcast to filter the corpus scan; more require a shuffle join.
_MAX_BROADCAST_KEYS = 2_000_000
_TEXT_PASSES = 3
# After this many failed comparisons, a tile's remaining pairs are prefiltered in bulk.
_MISSES_BEFORE_PREFILTER = 8
_ANY_BAND = -1
_LISTED_BANDS = -2
_TILE_KEY = ["bucket", "band", "first_block", "second_block"]
_SCREENED_COLUMNS = [*_TILE_KEY, "node", "component", "key", "bytes"]
_MEMBER_DTYPE = np.dtype(
    [("node", "i8"), ("bytes", "i4"), ("band", "i4"), ("bucket", "i8"), ("shared", "?")]
)


class Similarity(Protocol):
    """A text sketching scheme and the exact similarity check that it approximates."""

    bands: int
    band_size: int
    sample_type: type
    min_agreement: float

    def sketch(self, text: Column) -> Column:
        """Return a struct with a binary ``signature`` and a ``digest`` (null to skip matching)."""

    def prepare(self, text: bytes) -> Any:
        """Preprocess a text for comparison by :meth:`confirm`."""

    def confirm(self, first: Any, second: Any) -> bool:
        """Return whether two prepared texts are similar."""


class LeanSimilarity(Similarity, Protocol):
    """A similarity that can also reject pairs in bulk, as required by the lean plan."""

    def rule_out(self, texts: Sequence[Any], pairs: np.ndarray) -> np.ndarray:
        """Flag the index ``pairs`` of prepared ``texts`` guaranteed to fail :meth:`confirm`."""


def find_similar_groups(
    docs: DataFrame,
    similarity: Similarity | LeanSimilarity,
    fields: Sequence[str],
    block_bytes: int = BLOCK_BYTES,
    lean: bool = False,
) -> DataFrame:
    """Return the ``key``, ``component_id`` and given sketch ``fields`` for each row of ``docs``."""
    with workspace(docs.sparkSession) as scratch:
        sketched = docs.select(
            document_key().alias("key"),
            F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"),
            similarity.sketch(F.col("text")).alias("sketch"),
        ).select(
            F.monotonically_increasing_id().alias("node"), "key", "bytes", "sketch.*"
        )
        total_bytes = F.zeroifnull(F.sum("bytes"))
        rows, corpus_stats = materialize_measured(
            sketched, rows=F.count("*"), bytes=total_bytes
        )
        deduplicated = materialize(
            compact_partitions(_deduplicate_by_digest(rows), corpus_stats["rows"])
        )
        if lean:
            required_columns = dict.fromkeys(["key", "digest", *fields])
            with_signatures, rows = rows, materialize(rows.select(*required_columns))
            scratch.release(with_signatures)
            members, n_members = _find_shared_buckets_packed(
                deduplicated, corpus_stats["rows"], similarity
            )
        else:
            shared = _find_shared_buckets(_explode_bands(deduplicated, similarity))
            shared = compact_partitions(shared, corpus_stats["rows"] * similarity.bands)
            members, n_members = materialize_counted(shared)
        candidates = deduplicated.select("key", "node", "bytes", "signature").join(
            members, "node", "semi"
        )
        candidates = materialize(
            compact_partitions(candidates, corpus_stats["rows"] + n_members)
        )
        nodes = materialize(deduplicated.select("digest", "least_id", "node"))
        scratch.release(deduplicated)
        if lean:
            pass_bytes = max(_PASS_FRACTION * corpus_stats["bytes"], _LEAST_PASS_BYTES)
            verify = partial(
                _verify_in_passes, docs, candidates, pass_bytes, similarity
            )
        else:
            verify = partial(
                _verify_candidates,
                _materialize_in_passes(_fetch_texts(docs, candidates, 1)),
                similarity,
            )

        forest, prev_comparisons = (
            members.select("node", F.col("node").alias("root")).limit(0),
            math.inf,
        )
        for seed in count():
            single_pivot = lean and not seed
            pivot_members = (
                compact_partitions(_min_pivot_per_node(members), n_members)
                if single_pivot
                else members
            )
            pivot_members, n_pivot_members = materialize_counted(
                compact_partitions(_build_pivot_buckets(pivot_members), n_members)
            )
            links = verify(
                _build_tiles(
                    pivot_members, n_pivot_members, _PIVOT_BLOCK_FRACTION * block_bytes
                )
            )
            forest = build_star_forest(forest.union(links))
            scratch.release(pivot_members)
            members, remaining = materialize_measured(
                _split_buckets(
                    members, n_members, forest, seed, 1 if single_pivot else 2
                ),
                rows=F.count("*"),
                comparisons=F.sum(F.when(F.col("probe"), F.col("size").cast("double"))),
            )
            n_members = remaining["rows"]
            if not n_members:
                break
            if (
                not _PIVOT_ROUND_COST * n_members
                < remaining["comparisons"]
                < 0.75 * prev_comparisons
            ):
                if lean:
                    members = materialize(
                        compact_partitions(_merge_buckets_by_pivot(members), n_members)
                    )
                forest = build_star_forest(
                    forest.union(verify(_build_tiles(members, n_members, block_bytes)))
                )
                break
            prev_comparisons = remaining["comparisons"]

        labelled = rows.join(
            _assign_component_ids(nodes, corpus_stats["rows"], forest), "digest", "left"
        )
        labelled = labelled.withColumn(
            "component_id", F.coalesce("component_id", "key.doc_id")
        )
        return scratch.result(
            compact_partitions(
                labelled.select("key", "component_id", *fields), corpus_stats["rows"]
            )
        )


def _materialize_in_passes(parts: Iterable[DataFrame]) -> DataFrame:
    """Union ``parts``, materializing them sequentially so only one has shuffle files at a time."""
    return reduce(DataFrame.union, map(materialize, parts))


def _deduplicate_by_digest(rows: DataFrame) -> DataFrame:
    by_digest = rows.where(F.col("digest").isNotNull()).groupBy("digest")
    return by_digest.agg(
        F.min("key.doc_id").alias("least_id"),
        F.min(F.struct("node", "key", "bytes", "signature")).alias("first"),
    ).select("digest", "least_id", "first.*")


def _explode_bands(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per node and ``band``, with the node's ``bucket`` in that band."""
    band_bytes = similarity.band_size * np.dtype(similarity.sample_type).itemsize
    buckets = [
        seeded_hash(band, F.substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(similarity.bands)
    ]
    return nodes.select(
        "node",
        (F.col("bytes") + F.length("signature")).alias("bytes"),
        F.posexplode(F.array(*buckets)).alias("band", "bucket"),
    )


def _find_shared_buckets(members: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's ``pivot``."""
    shared = totals(members, "bucket", size=F.count("*"), first=F.min("node")).where(
        "size > 1"
    )
    pivot = F.struct(F.col("first").alias("node"), F.col("first").alias("component"))
    return members.join(shared, "bucket").select(
        *members.columns, F.col("node").alias("component"), pivot.alias("pivot")
    )


def _find_shared_buckets_packed(
    nodes: DataFrame, n_nodes: int, similarity: Similarity
) -> tuple[DataFrame, int]:
    """Return the result of :func:`_find_shared_buckets` and its row count.

    Members are packed into arrays to avoid creating rows for the many singleton buckets.
    """
    spark = nodes.sparkSession
    n_bands = max(
        _BANDS_PER_PASS, _LEAST_PASS_BYTES // ((n_nodes or 1) * _MEMBER_DTYPE.itemsize)
    )
    n_bands = min(n_bands, similarity.bands)
    n_partitions = max(
        math.ceil(n_nodes * n_bands / _MEMBERS_PER_PARTITION), get_parallelism(spark)
    )
    band_bytes = similarity.band_size * np.dtype(similarity.sample_type).itemsize

    def find_colliding_members(bands: Sequence[int]) -> DataFrame:
        band_samples = nodes.select(
            "node",
            (F.col("bytes") + F.length("signature")).alias("bytes"),
            F.substring(
                "signature", bands[0] * band_bytes + 1, len(bands) * band_bytes
            ).alias("samples"),
        )
        partition_fn = partial(
            _partition_members, similarity.sample_type, bands, n_partitions
        )
        partitioned = band_samples.mapInArrow(
            partition_fn, "lane bigint, members binary"
        )
        schema = "node bigint, bytes int, band int, bucket bigint"
        colliding = map_groups(partitioned, ["lane"], _drop_singleton_buckets, schema)
        return compact_partitions(colliding, n_nodes * len(bands))

    with workspace(spark) as scratch:
        band_batches = batched(range(similarity.bands), n_bands)
        members = _materialize_in_passes(map(find_colliding_members, band_batches))
        n_members = members.count()
        return (
            scratch.result(
                compact_partitions(_find_shared_buckets(members), n_members)
            ),
            n_members,
        )


def _partition_members(
    sample_type: type,
    bands: Sequence[int],
    n_lanes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack members into one array per batch and hash partition (``lane``).

    Each batch sends one member per bucket to that bucket's partition. The rest are known not to be
    singletons, so they are spread across partitions to avoid skew from very large buckets.
    """
    for batch in batches:
        samples = binary_as_rows(batch["samples"], sample_type).reshape(
            len(batch), len(bands), -1
        )
        members = np.zeros((len(bands), len(batch)), _MEMBER_DTYPE)
        members["node"], members["bytes"] = (
            batch["node"].to_numpy(),
            batch["bytes"].to_numpy(),
        )
        members["band"] = np.array(bands)[:, None]
        members["bucket"] = reduce(combine, samples.T, members["band"]).view(np.int64)
        members = members.ravel()
        order, is_first, is_singleton = _bucket_runs(members["bucket"])
        members["shared"][order[~is_singleton]] = True
        partition_ids = members["bucket"] % n_lanes
        non_first = order[~is_first]
        partition_ids[non_first] = (
            combine(members["node"][non_first], members["band"][non_first]) % n_lanes
        )
        order = np.argsort(
            partition_ids.astype(np.min_scalar_type(n_lanes)), kind="stable"
        )
        starts = np.flatnonzero(run_starts(partition_ids[order]))
        packed = [part.tobytes() for part in np.split(members.take(order), starts[1:])]
        yield pa.record_batch({"lane": partition_ids[order[starts]], "members": packed})


def _drop_singleton_buckets(lanes: pa.Table, bounds: np.ndarray) -> pa.Table:
    colliding = []
    for start, end in pairwise(bounds):
        members = np.frombuffer(
            b"".join(lanes["members"][start:end].to_pylist()), _MEMBER_DTYPE
        )
        order, _, is_singleton = _bucket_runs(members["bucket"])
        colliding.append(members.take(order[~is_singleton | members["shared"][order]]))
    members = np.concatenate(colliding)
    return pa.table({name: members[name].copy() for name in _MEMBER_DTYPE.names[:-1]})


def _bucket_runs(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order of ``buckets``, plus run-start and singleton masks in that order."""
    order = np.argsort(buckets)
    is_first = run_starts(buckets[order])
    return order, is_first, is_first & np.append(is_first[1:], True)


def _fetch_texts(
    docs: DataFrame, wanted: DataFrame, n_shards: int
) -> Iterator[DataFrame]:
    joined = docs.select(document_key().alias("key"), "text").join(
        wanted.drop("bytes"), "key"
    )
    for shard_id in range(n_shards):
        shard = (
            joined.where(F.pmod(F.xxhash64("key"), n_shards) == shard_id)
            if n_shards > 1
            else joined
        )
        yield shard.dropDuplicates(["key"]).drop("key")


def _min_pivot_per_node(members: DataFrame) -> DataFrame:
    """Select each node's minimum pivot, which most duplicates of a text have in common."""
    return members.groupBy("node", "component", "bytes").agg(
        F.min("pivot").alias("pivot")
    )


def _merge_buckets_by_pivot(members: DataFrame) -> DataFrame:
    """Merge buckets with the same pivot, collecting each node's source ``bands``."""
    grouped = members.groupBy(
        F.col("pivot.node").alias("bucket"), "node", "component", "bytes"
    )
    merged = grouped.agg(
        F.max("probe").alias("probe"), F.collect_list("band").alias("bands")
    )
    return merged.withColumn("band", F.lit(_LISTED_BANDS))


def _build_pivot_buckets(members: DataFrame) -> DataFrame:
    """Build one bucket per pivot: the pivot as probe, plus its candidates from other components.

    All buckets rank nodes in the same order, so a pair that shares many bands is compared once.
    """
    node_and_pivot = F.array(
        F.struct("node", "component", "bytes"),
        F.struct("pivot.*", F.lit(1).alias("bytes")),
    )
    return (
        members.where("component != pivot.component")
        .select(F.col("pivot.node").alias("bucket"), F.inline(node_and_pivot))
        .distinct()
        .withColumns(
            {"band": F.lit(_ANY_BAND), "probe": F.col("node") == F.col("bucket")}
        )
    )


def _split_buckets(
    members: DataFrame,
    n_members: int,
    forest: DataFrame,
    seed: int,
    max_resolved_size: int,
) -> DataFrame:
    """Return the buckets that may contain undiscovered links, each with a new ``pivot``.

    Members outside the largest component are flagged as ``probe``. Buckets with at most
    ``max_resolved_size`` members are already resolved; that size is two once every pivot has been
    compared.
    """
    current = compact_partitions(
        members.join(forest, "node", "left"), n_members
    ).select(
        "bucket", "band", "node", "bytes", F.coalesce("root", "node").alias("component")
    )
    node_hash = seeded_hash(seed, "node")
    component_stats = current.groupBy("bucket", "component").agg(
        F.count("*").alias("count"),
        F.min(node_hash).alias("lot"),
        F.min_by("node", node_hash).alias("node"),
    )
    bucket_stats = totals(
        compact_partitions(component_stats, n_members),
        "bucket",
        size=F.sum("count"),
        largest=F.max(F.struct("count", "component")),
        pivot=F.min_by(F.struct("node", "component"), "lot"),
    )
    unresolved = bucket_stats.where(
        f"size > {max_resolved_size} AND largest.count < size"
    )
    return (
        compact_partitions(
            current.join(compact_partitions(unresolved, n_members), "bucket"), n_members
        )
        .withColumn("probe", F.col("component") != F.col("largest.component"))
        .drop("largest")
    )


def _build_tiles(members: DataFrame, n_members: int, block_bytes: float) -> DataFrame:
    """Assign members to tiles so that each probe shares a tile with every member of its bucket.

    Probes are hashed into the first blocks of their bucket and the other members into the rest.
    A tile is a pair of blocks, the first of which holds probes.
    """
    is_probe = F.col("probe")

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, F.col("bytes"))) / block_bytes),
            F.count_if(condition),
        )

    block_counts = totals(
        members,
        "bucket",
        probe_blocks=count_blocks(is_probe),
        other_blocks=count_blocks(~is_probe),
    )
    probe_blocks = F.col("probe_blocks")
    other_blocks = F.col("other_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(is_probe, F.pmod(node_hash, probe_blocks)).otherwise(
        probe_blocks + F.pmod(node_hash, other_blocks)
    )
    n_partners = probe_blocks + F.when(is_probe, other_blocks).otherwise(0)
    output_columns = ["bucket", "band", "node", "component", "probe", "block"]
    if "bands" in members.columns:
        # A merged bucket may be a single block of probes, which is then paired with an empty block.
        n_partners = F.greatest(n_partners, F.when(is_probe, 2))
        output_columns = [*output_columns, "bands"]
    return (
        compact_partitions(
            members.join(compact_partitions(block_counts, n_members), "bucket"),
            n_members,
        )
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .where("partner != block")
        .select(
            *output_columns,
            F.least("block", "partner").alias("first_block"),
            F.greatest("block", "partner").alias("second_block"),
        )
    )


def _verify_candidates(
    texts: DataFrame, similarity: Similarity, tiles: DataFrame
) -> DataFrame:
    """Return the links that connect each probe to all similar members of its tiles."""
    return _find_links(tiles.join(texts, "node"), partial(_link_tile, similarity))


def _verify_in_passes(
    docs: DataFrame,
    wanted: DataFrame,
    pass_bytes: float,
    similarity: LeanSimilarity,
    tiles: DataFrame,
) -> DataFrame:
    """Like :func:`_verify_candidates`, but prefilter tiles before fetching texts from ``docs``."""
    key_hash = F.xxhash64("key")
    signature_bytes = (
        similarity.bands
        * similarity.band_size
        * np.dtype(similarity.sample_type).itemsize
    )

    def prefilter_batch(tile_batch: DataFrame) -> DataFrame:
        with_signatures = tile_batch.join(wanted, "node")
        schema = f"{with_signatures.select(_SCREENED_COLUMNS).schema.toDDL()}, partners binary"
        return map_groups(
            with_signatures,
            _TILE_KEY,
            partial(_screen_tiles, similarity),
            schema,
            ["node"],
        )

    def verify_batch(tile_batch: DataFrame) -> DataFrame:
        if tile_batch.count() > _MAX_BROADCAST_KEYS:
            required_keys = materialize(tile_batch.select("key", "node").distinct())
            with_texts = tile_batch.join(
                _materialize_in_passes(_fetch_texts(docs, required_keys, _TEXT_PASSES)),
                "node",
            )
        else:
            hashes = F.broadcast(tile_batch.select(key_hash.alias("hash")))
            texts = docs.select(document_key().alias("key"), "text")
            texts = texts.join(hashes, key_hash == F.col("hash"), "semi")
            with_texts = tile_batch.join(texts.dropDuplicates(["key"]), "key")
        return _find_links(
            with_texts.drop("key"), partial(_link_screened_tile, similarity)
        )

    with workspace(docs.sparkSession) as scratch:
        tiles, n_rows = materialize_counted(tiles)
        prefiltered = _map_tiles_in_passes(
            prefilter_batch, tiles, math.ceil(n_rows * signature_bytes / pass_bytes)
        )
        text_bytes = prefiltered.agg(F.zeroifnull(F.sum("bytes"))).first()[0]
        links = _map_tiles_in_passes(
            verify_batch, prefiltered, math.ceil(text_bytes / pass_bytes)
        )
        return scratch.result(compact_partitions(links, n_rows))


def _map_tiles_in_passes(
    transform: Callable[[DataFrame], DataFrame], tiles: DataFrame, n_passes: int
) -> DataFrame:
    """Apply ``transform`` to batches of whole tiles, persisting only the result of each pass."""
    n_passes, results = max(n_passes, 1), []
    for pass_index in range(n_passes):
        tile_batch = tiles.where(F.pmod(F.xxhash64(*_TILE_KEY), n_passes) == pass_index)
        with workspace(tiles.sparkSession) as scratch:
            results.append(scratch.result(transform(tile_batch)))
    return reduce(DataFrame.union, results)


def _iter_candidates(
    similarity: Similarity, tile: pa.Table, components: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe's row index and the candidate rows to verify from other ``components``.

    A pair is compared only in the first band it shares, and a pair within one block only in that
    block's first tile. The caller may merge components between probes.
    """
    signatures = binary_as_rows(tile["signature"], similarity.sample_type)
    band, first_block, second_block = (tile[name][0].as_py() for name in _TILE_KEY[1:])
    blocks = tile["block"].to_numpy()
    in_first_tile = (first_block == 0) & (np.maximum(blocks, 1) == second_block)
    unvisited = np.ones(len(tile), bool)
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        unvisited[probe] = False
        eligible = (blocks != blocks[probe]) | in_first_tile[probe]
        candidates = np.flatnonzero(
            unvisited & eligible & (components != components[probe])
        )
        matches = signatures[candidates] == signatures[probe]
        meets_threshold = matches.mean(axis=1) >= similarity.min_agreement
        candidates = candidates[meets_threshold]
        matches = matches[meets_threshold]
        if len(candidates) and band != _ANY_BAND:
            matches_by_band = matches.reshape(
                -1, similarity.bands, similarity.band_size
            )
            shared_bands = reduce(np.logical_and, matches_by_band.transpose(2, 0, 1))
            band_mask = np.zeros(similarity.bands, bool)
            band_mask[
                (
                    tile["bands"][probe].values.to_numpy()
                    if band == _LISTED_BANDS
                    else band
                )
            ] = True
            candidates = candidates[
                band_mask[shared_bands.argmax(axis=1)] & shared_bands.any(axis=1)
            ]
        yield probe, candidates


def _screen_tiles(
    similarity: Similarity, tiles: pa.Table, bounds: np.ndarray
) -> pa.Table:
    """Keep members of candidate pairs, each with a ``partners`` bitmap of its tile's kept rows."""
    row_indices, partners = [], []
    for start, end in pairwise(bounds):
        tile = tiles[start:end]
        adjacency = np.zeros((len(tile), len(tile)), bool)
        for probe, candidates in _iter_candidates(
            similarity, tile, tile["component"].to_numpy()
        ):
            adjacency[probe, candidates] = True
        paired_rows = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
        row_indices.append(start + paired_rows)
        partners.append(
            rows_as_binary(np.packbits(adjacency[paired_rows][:, paired_rows], axis=1))
        )
    prefiltered = tiles.select(_SCREENED_COLUMNS).take(np.concatenate(row_indices))
    return prefiltered.append_column("partners", pa.concat_arrays(partners))


def _find_links(
    tiles: DataFrame, link_fn: Callable[[pa.Table], Iterator[tuple[int, int]]]
) -> DataFrame:
    """Apply ``link_fn`` to each tile, sorted by node, and return the linked component pairs."""

    def collect_links(tile_batch: pa.Table, bounds: np.ndarray) -> pa.Table:
        links = {
            pair
            for start, end in pairwise(bounds)
            for pair in link_fn(tile_batch[start:end])
        }
        src, dst = np.array(list(links), np.int64).reshape(-1, 2).T
        return pa.table({"a": src, "b": dst})

    return map_groups(tiles, _TILE_KEY, collect_links, "a bigint, b bigint", ["node"])


def _link_tile(similarity: Similarity, tile: pa.Table) -> Iterator[tuple[int, int]]:
    """Yield the component pairs to merge from a tile with signatures and texts."""
    components = tile["component"].to_numpy().copy()
    texts = as_bytes(tile["text"])
    get_prepared = cache(lambda row: similarity.prepare(texts[row]))
    for probe, candidates in _iter_candidates(similarity, tile, components):
        for candidate in candidates:
            low, high = sorted((components[probe], components[candidate]))
            if low != high and similarity.confirm(
                get_prepared(probe), get_prepared(candidate)
            ):
                components[components == high] = low
                yield high, low


def _link_screened_tile(
    similarity: LeanSimilarity, tile: pa.Table
) -> Iterator[tuple[int, int]]:
    """Like :func:`_link_tile`, but for a prefiltered tile with ``partners`` and texts.

    A few comparisons resolve all pairs of true duplicates. Only false positives fail repeatedly.
    """
    components = tile["component"].to_numpy().copy()
    texts = [similarity.prepare(text) for text in as_bytes(tile["text"])]
    pending = np.argwhere(
        np.unpackbits(binary_as_rows(tile["partners"], np.uint8), axis=1)
    )
    miss_counter = count(1)
    while len(pending):
        (probe, candidate), pending = pending[0], pending[1:]
        if similarity.confirm(texts[probe], texts[candidate]):
            low, high = sorted((components[probe], components[candidate]))
            components[components == high] = low
            pending = pending[components[pending[:, 0]] != components[pending[:, 1]]]
            yield high, low
        elif next(miss_counter) == _MISSES_BEFORE_PREFILTER:
            pending = pending[~similarity.rule_out(texts, pending)]


def _assign_component_ids(
    nodes: DataFrame, n_nodes: int, forest: DataFrame
) -> DataFrame:
    """Map each ``digest`` to the minimum document id in its connected component."""
    with_roots = compact_partitions(nodes.join(forest, "node", "left"), n_nodes).select(
        "digest", "least_id", F.coalesce("root", "node").alias("root")
    )
    component_ids = compact_partitions(
        totals(with_roots, "root", component_id=F.min("least_id")), n_nodes
    )
    return compact_partitions(with_roots.join(component_ids, "root"), n_nodes).select(
        "digest", "component_id"
    )
