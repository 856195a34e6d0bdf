"""Toxicity scoring with a convolutional network over hashed words and per-language thresholds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.arrays import lengths_to_offsets, combine, run_starts, sigmoid
from cartloom.llm.convnet import ConvNet, PackedSequences
from cartloom.llm.frames import pack_rows, unpack_rows
from cartloom.llm.labels import (
    to_binary_labels,
    collect_within_budget,
    sample_labelled_docs,
)
from cartloom.llm.words import ALPHANUMERIC, Words, map_texts, iter_text_blocks
from cartloom.operators.frames import group_key
from cartloom.operators.sampling import DEFAULT_SEED
from cartloom.sources.scratch import materialize, workspace

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 24 << 20
DEFAULT_THRESHOLD = 0.5
# Minimum calibration labels per class for a language to get its own threshold.
MIN_CALIBRATION_LABELS = 10

# Embed the full word and three fixed-length stems to generalise to unseen inflections.
_STEM_BYTES = (None, 4, 6, 8)
_SLOT_BITS = 17
_FEATURE_BITS = 44
_EMBEDDING_DIM = 8
_FILTER_WIDTHS = (1, 2, 3)
_FILTERS_PER_WIDTH = 8
_TRAINING_STEPS = 400
# Hold out 1 in N labels from training so that even small label sets have calibration data.
_HOLDOUT_ONE_IN = 10
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier whose only input is the text.

    Words and stems are hashed to slots in an embedding table. ``tenants`` stores the feature hash
    each slot was trained on, to detect collisions: with max pooling, a single collision could cause
    a false positive for a long document.
    """

    tenants: np.ndarray
    network: ConvNet

    @classmethod
    def train(
        cls, texts: pa.Array, labels: np.ndarray, seed: int = DEFAULT_SEED
    ) -> ToxicityModel:
        """Train the network on in-memory texts.

        The first embedding dimension is initialised from each word's association with toxic texts,
        and the filters start with positive weights on it (Li et al., 2017). With random
        initialisation, max pooling would overfit a small sample by memorising its rare words.
        """
        rng = np.random.default_rng(seed)
        slot_tables = [
            _assign_slots(texts, labels, stem_bytes) for stem_bytes in _STEM_BYTES
        ]
        slot_features, slot_weights = (
            np.stack(arrays) for arrays in zip(*slot_tables, strict=True)
        )
        embeddings = 0.01 * rng.standard_normal(
            (slot_features.size + 1, _EMBEDDING_DIM), np.float32
        )
        embeddings[1:, 0] = slot_weights.ravel()
        network = ConvNet(embeddings, _FILTER_WIDTHS, _FILTERS_PER_WIDTH, rng)
        for tap in network.taps:
            tap[:, 0] = np.abs(tap[:, 0])
        network.head[:] = np.abs(network.head)
        network.intercept[:] = np.log(
            (labels.sum() + 1) / (len(labels) - labels.sum() + 2)
        )

        model = cls(slot_features, network)
        network.train(
            model._encode_all(texts), labels, _TRAINING_STEPS, rng, embedding_rate=0.05
        )
        return model

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null is scored as an empty string."""
        return map_texts(
            text, lambda texts: pa.array(self.probabilities(texts)), "double"
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Compute :meth:`score` for an in-memory block of texts."""
        return sigmoid(self.network.logits(self._encode(texts))).round(6)

    def _encode_all(self, texts: pa.Array) -> PackedSequences:
        """Encode all texts block by block into one preallocated array."""
        counts = [
            n
            for _, block in iter_text_blocks(texts)
            for n in Words(block, ALPHANUMERIC).counts
        ]
        bounds = lengths_to_offsets(np.array(counts, np.int64))
        tokens = np.empty((bounds[-1], len(_STEM_BYTES)), np.int32)
        for rows, block in iter_text_blocks(texts):
            tokens[bounds[rows.start] : bounds[rows.stop]] = self._encode(block).tokens
        return PackedSequences(tokens, bounds)

    def _encode(self, texts: list[bytes]) -> PackedSequences:
        words = Words(texts, ALPHANUMERIC)
        tokens = np.empty((len(words), len(_STEM_BYTES)), np.int32)
        for stem_idx, stem_bytes in enumerate(_STEM_BYTES):
            features = _features(words, stem_bytes)
            slots = _hash_to_slots(features)
            in_vocab = self.tenants[stem_idx, slots] == features
            tokens[:, stem_idx] = np.where(
                in_vocab, 1 + (stem_idx << _SLOT_BITS) + slots, 0
            )
        return PackedSequences(tokens, words.bounds)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, ``threshold`` and a ``toxic`` flag per row of ``docs``.

    The network is trained on full texts that have ``labels`` (``doc_id``, ``label``; 1 is toxic),
    capped at ``max_training_rows`` rows and ``max_training_bytes`` in total. The remaining labelled
    documents are used to calibrate the thresholds; see :func:`tune_language_thresholds`.

    Null labels and unknown ids are ignored. Duplicate rows count once in training and get the same
    score. A null ``lang`` is treated as its own language. Without labels, nothing is flagged as
    toxic. Null texts are scored as empty, and long texts are not truncated. Empty input returns no
    rows, and other columns are ignored.
    """
    with workspace(docs.sparkSession) as scratch:
        model, holdout_labels = fit_toxicity_model(
            docs, labels, max_training_rows, max_training_bytes, seed
        )
        scored = scratch.result(
            docs.select("doc_id", "lang", model.score("text").alias("score"))
        )
    return flag_toxic(
        scored, tune_language_thresholds(scored.join(holdout_labels, "doc_id"))
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    seed: int = DEFAULT_SEED,
) -> tuple[ToxicityModel, DataFrame]:
    """Train a reusable model as in :func:`score_toxicity`; return it with the held-out labels."""
    train_labels = labels.where(F.pmod(F.xxhash64("doc_id"), _HOLDOUT_ONE_IN) > 0)
    text = F.coalesce("text", F.lit(""))
    with workspace(docs.sparkSession):
        sample = materialize(
            sample_labelled_docs(docs, train_labels, text, max_training_rows, seed)
        )
        table = collect_within_budget(
            sample, F.octet_length("example"), max_training_bytes
        )
    model = ToxicityModel.train(table["example"], table["label"].to_numpy(), seed)
    train_ids = docs.sparkSession.createDataFrame(table.select(["doc_id"]))
    return model, to_binary_labels(labels).join(
        F.broadcast(train_ids), "doc_id", "anti"
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang`` and a ``toxic`` flag (``score >= threshold``).

    Languages missing from ``thresholds`` default to 0.5. Other columns pass through, unless their
    names collide with an added column.
    """
    language_key = group_key(["lang"])
    threshold_lookup = materialize(
        thresholds.select(language_key.alias("language"), "threshold")
    )
    joined = pack_rows(scored, language=language_key).join(
        threshold_lookup, "language", "left"
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return unpack_rows(
        joined, threshold=threshold, toxic=F.col("row.score") >= threshold
    )


def tune_language_thresholds(scored: DataFrame) -> DataFrame:
    """Return the ``threshold`` that maximises F1 per ``lang``, given ``score`` and ``label`` columns.

    Thresholds are multiples of 0.01, with ties broken by proximity to 0.5. Languages with too few
    labels of either class are omitted.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = scored.groupBy("lang", score_bin, "label").count()
    cutoffs = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    is_flagged = F.col("step") >= F.col("cut")
    is_toxic = F.col("label") == 1

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    candidates = histogram.withColumn("cut", cutoffs).groupBy("lang", "cut")
    candidates = candidates.agg(
        F.try_divide(
            count_where(is_flagged & is_toxic),
            count_where(is_flagged) + count_where(is_toxic),
        ).alias("merit"),
        F.least(count_where(is_toxic), count_where(~is_toxic)).alias("support"),
    )
    threshold = F.col("cut") / _THRESHOLD_STEPS
    sort_key = F.struct("merit", -F.abs(threshold - DEFAULT_THRESHOLD), "cut")
    eligible = candidates.where(F.col("support") >= MIN_CALIBRATION_LABELS)
    return eligible.groupBy("lang").agg(
        F.max_by(threshold, sort_key).alias("threshold")
    )


def _features(words: Words, stem_bytes: int | None) -> np.ndarray:
    return (words.hashes(stem_bytes) >> (64 - _FEATURE_BITS)).view(np.int64)


def _hash_to_slots(features: np.ndarray) -> np.ndarray:
    return features & ((1 << _SLOT_BITS) - 1)


def _assign_slots(
    texts: pa.Array, labels: np.ndarray, stem_bytes: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each slot's feature hash and toxicity weight, keeping the highest weight on collision.

    The weight is based on how far a feature's likelihood-ratio statistic exceeds the maximum
    expected by chance for this number of features.
    """
    features, counts, toxic_counts = _count_feature_contexts(texts, labels, stem_bytes)
    base_rate = (toxic_counts.sum() + 1) / (counts.sum() + 2)
    rate = np.clip(toxic_counts / counts, base_rate, 1 - 1e-12)
    llr = toxic_counts * np.log(rate / base_rate) + (counts - toxic_counts) * np.log(
        (1 - rate) / (1 - base_rate)
    )
    excess_llr = np.maximum(llr - np.log(len(features) + 1), 0)
    weights = 3 * np.tanh(excess_llr / 4) * ((rate - base_rate) / (1 - base_rate)) ** 2

    order = np.lexsort((-counts, -weights))
    order = order[counts[order] > 1]
    slots, best_idx = np.unique(_hash_to_slots(features[order]), return_index=True)
    slot_features = np.full(1 << _SLOT_BITS, -1)
    slot_weights = np.zeros(1 << _SLOT_BITS)
    slot_features[slots], slot_weights[slots] = (
        features[order[best_idx]],
        weights[order[best_idx]],
    )
    return slot_features, slot_weights


def _count_feature_contexts(
    texts: pa.Array, labels: np.ndarray, stem_bytes: int | None
) -> list[np.ndarray]:
    """Return the distinct features and their distinct context counts, overall and in toxic texts."""
    contexts = np.concatenate(
        [np.zeros(0, np.int64), *_encode_feature_contexts(texts, labels, stem_bytes)]
    )
    contexts.sort()
    contexts = contexts[run_starts(contexts)]
    is_toxic = contexts.astype(np.int8) & 1
    contexts >>= 63 - _FEATURE_BITS
    starts = np.flatnonzero(run_starts(contexts))
    return [
        contexts[starts],
        np.diff(starts, append=len(contexts)),
        np.add.reduceat(is_toxic, starts),
    ]


def _encode_feature_contexts(
    texts: pa.Array, labels: np.ndarray, stem_bytes: int | None
) -> Iterator[np.ndarray]:
    """Bit-pack each word's feature, context hash and label so that duplicated text counts once."""
    for rows, block in iter_text_blocks(texts):
        words = Words(block, ALPHANUMERIC)
        features = _features(words, stem_bytes)
        context = combine(np.roll(features, 1), np.roll(features, -1)) >> (
            _FEATURE_BITS + 2
        )
        label = labels[rows][words.owners]
        yield (features << (63 - _FEATURE_BITS)) | (context.view(np.int64) << 1) | label
