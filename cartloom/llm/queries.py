"""Queries that run each corpus operator on a full table and report counts and digests.

The reports are much smaller than the texts, so two runs or two versions of a corpus are cheap to
compare. Digests are the SHA-256 of UTF-8 text, in lowercase hex.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartloom.llm.chat import format_conversations, parse_chatml, unescape
from cartloom.llm.corpus import (
    N_SHARDS,
    QUALITY_TASK,
    SOURCE_WEIGHTS,
    TOXICITY_TASK,
    ClassificationTask,
    read_table,
)
from cartloom.llm.decontamination import find_contamination
from cartloom.llm.fingerprints import (
    EditEmbedding,
    find_edited_copies,
    fingerprint_similarity,
    text_digest,
)
from cartloom.llm.minhash import MinHash, find_near_duplicates
from cartloom.llm.mixing import cycled_weights, mix_sources
from cartloom.llm.quality import fit_quality_model
from cartloom.llm.secret_candidates import KINDS, RULES
from cartloom.llm.secret_scan import (
    fit_secret_model,
    scan_secrets,
    build_weakly_labelled_findings,
)
from cartloom.llm.sharding import assign_shards, group_links, stored_size
from cartloom.llm.substrings import remove_repeats
from cartloom.llm.toxicity import score_toxicity
from cartloom.llm.words import word_count
from cartloom.sources.scratch import materialize, workspace


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per document, how many words fall in benchmark 10-grams and which items match."""
    docs, benchmark_df = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark_df, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    docs = materialize(
        read_table(spark, folder, "documents").select(
            "doc_id",
            stored_size("text").alias("size"),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
            F.unhex(F.md5("text")).alias("digest"),
        )
    )
    links_df = group_links(docs, F.col("digest"))
    return assign_shards(docs, links_df, N_SHARDS, F.col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, by a Jaccard similarity of 0.8 on word pairs."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), MinHash(shingle_words=2)
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of words sampled per document for a mixture the size of the corpus."""
    docs = read_table(spark, folder, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed_df = mix_sources(
        sizes_df, cycled_weights(sizes_df, SOURCE_WEIGHTS), F.col("size")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity.

    ``predicted`` uses a threshold of 0.5, while ``flagged`` uses the per-language threshold.
    """
    docs = read_table(spark, folder, "documents")
    scored_df = score_toxicity(docs, TOXICITY_TASK.training_labels(spark, folder))
    return scored_df.select(
        *_prediction_columns(TOXICITY_TASK),
        "threshold",
        F.col("toxic").alias("flagged"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's probability of being high-quality prose."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(docs, QUALITY_TASK.training_labels(spark, folder))
    return docs.select("doc_id", model.score("text").alias("score")).select(
        _prediction_columns(QUALITY_TASK)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated 35-word passages and hash the remaining words."""
    deduped_df = remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text"), 35
    )
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts and a digest of each document's rule matches, plus all spans as kind:start:end.

    Spans cover the full match, so an assignment's span starts at the variable name.
    """
    docs = read_table(spark, folder, "documents")
    scanned_df = scan_secrets(
        docs, fit_secret_model(build_weakly_labelled_findings(docs))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def to_sortable_entry(span: Column) -> Column:
        entry = F.concat_ws(":", span.kind, span.match_start, span.end).alias("entry")
        return F.struct(
            span.match_start, F.array_position(F.lit(KINDS), span.kind), entry
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["entry"], ","
        )

    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULES
        ),
        F.sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def compute_revision_similarity(revisions: DataFrame, docs: DataFrame) -> DataFrame:
    """Compute the similarity of each ``text`` to its ``edited_text`` and an unrelated ``next_text``.

    ``text`` and ``next_text`` must appear in ``docs``. ``component_id`` identifies the text's group
    of edited copies within ``docs``.
    """
    embedding = EditEmbedding()
    with workspace(docs.sparkSession) as scratch:
        copies_df = find_edited_copies(docs, embedding)
        lookup_df = scratch.result(
            copies_df.select("digest", "fingerprint", "component_id").distinct()
        )
        scratch.release(copies_df)
        hashed_df = revisions.select(
            "doc_id",
            F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"),
            F.unhex(F.sha2(F.coalesce("edited_text", F.lit("")), 256)).alias(
                "edited_digest"
            ),
            embedding.fingerprint("edited_text").alias("edited"),
            text_digest("text").alias("digest"),
            text_digest("next_text").alias("next_digest"),
        )
        hashed_df = scratch.result(hashed_df)
    next_lookup_df = lookup_df.selectExpr(
        "digest AS next_digest", "fingerprint AS next"
    )
    joined_df = hashed_df.join(lookup_df, "digest", "left").join(
        next_lookup_df, "next_digest", "left"
    )
    return joined_df.select(
        "doc_id",
        "n_chars",
        F.lower(F.hex("edited_digest")).alias("edited_sha256"),
        F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("edited")).alias("edited_fingerprint"),
        fingerprint_similarity("fingerprint", "edited").alias("near_edited"),
        fingerprint_similarity("fingerprint", "next").alias("near_next"),
        "component_id",
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations as ChatML, parse them back, and hash the turns and the loss text.

    Long conversations are hashed incrementally, one chunk at a time and in order.
    """
    id_type = turns.select("conv_id").dtypes[0][1]
    schema = StructType.fromDDL(
        f"conv_id {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint, rewrites_history boolean"
    )
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        reports = (
            _summarize_round_trip(*group)
            for group in groupby(chunks, itemgetter("conv_id"))
        )
        for rows in batched(reports, 1000):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    formatted_df = format_conversations(turns).drop("spans")
    unsplit_df = formatted_df.where("n_pieces = 1")
    split_df = formatted_df.where("n_pieces > 1").repartition("conv_id")
    split_df = split_df.sortWithinPartitions("conv_id", "piece")
    return unsplit_df.mapInArrow(summarize_partition, schema).union(
        split_df.mapInArrow(summarize_partition, schema)
    )


def _prediction_columns(task: ClassificationTask) -> list[Column]:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        task.held_out().alias("held_out"),
        F.col("score"),
        predicted,
    ]


def _summarize_round_trip(
    conv_id: Any, chunks: Iterable[dict[str, Any]]
) -> dict[str, Any]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    report = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for chunk in chunks:
        for role, text in parse_chatml(chunk["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            report["n_turns"] += 1
        for span in chunk["loss_spans"]:
            loss_text = unescape(chunk["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            report["loss_chars"] += len(loss_text)
        report["formatted_chars"] += len(chunk["text"])
        report["rewrites_history"] |= chunk["rewrites_history"]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **report, **digests}
