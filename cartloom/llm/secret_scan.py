"""Detect credentials with fixed rules and a character-level convolutional network."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cartloom.llm.arrays import lengths_to_offsets, sigmoid, expand_runs
from cartloom.llm.convnet import ConvNet, PackedSequences
from cartloom.llm.labels import collect_within_budget
from cartloom.llm.secret_candidates import (
    CANDIDATE_PREFILTER,
    MODEL_KIND,
    find_candidates,
)
from cartloom.llm.secret_examples import generate_synthetic_findings
from cartloom.operators.frames import create_inline_table
from cartloom.operators.sampling import DEFAULT_SEED, seeded_hash
from cartloom.sources.scratch import materialize, workspace

MAX_TRAINING_ROWS = 40_000
MAX_TRAINING_BYTES = 8 << 20
N_SYNTHETIC_FINDINGS = 12_000

_TEXT_COLUMNS = ("before", "value", "after")
_CANDIDATES_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, "
    "before: string, value: string, after: string, match_start: bigint>>"
)
_SECRETS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, score: double, match_start: bigint>>"
# Numbers, dates, network addresses and host names.
_NON_SECRET_PATTERN = r"^([0-9.+/-]+|[a-z0-9.-]+\.(com|org|net))$"

# Each position has three embeddings, specific to its segment (before, value or after): the
# character, its character class, and its distance from the start or end of the value.
_VOCAB_SIZE = 128
_CHARACTER_CLASSES = np.array(
    [
        [c.islower(), c.isupper(), c.isdigit(), c.isspace(), True].index(True)
        for c in map(chr, range(_VOCAB_SIZE))
    ]
)
_DISTANCES = np.array([1, 2, 4, 8, 12, 16, 20, 24, 32, 40])
_EMBEDDING_DIM = 16
_FILTER_WIDTHS = (2, 4, 7)
_FILTERS_PER_WIDTH = 24
_TRAINING_STEPS = 1500
_SCORING_BATCH_SIZE = 512

# Hold out one in this many findings from training, so that some always remain for calibration.
_HOLDOUT_ONE_IN = 5
_LOGIT_STEP = 0.05
_LOGIT_LIMIT = 50


@dataclass(frozen=True)
class SecretModel:
    """A network that classifies a value in context, with its calibration and ``threshold``."""

    network: ConvNet
    slope: float
    shift: float
    threshold: float

    def probabilities(self, findings: Sequence[Sequence[str]]) -> np.ndarray:
        """Return the calibrated probability that each (before, value, after) is a secret."""
        logits = [
            self.network.logits(_encode(batch))
            for batch in batched(findings, _SCORING_BATCH_SIZE)
        ]
        return sigmoid(self.slope * np.concatenate([[], *logits]) + self.shift)

    def secrets(self, text: str) -> list[tuple[str, int, int, float, int]]:
        """Return (kind, start, end, score, match_start) for each secret in ``text``."""
        candidates = find_candidates(text)
        scores = self.probabilities([(c.before, c.value, c.after) for c in candidates])
        return [
            (
                candidate.kind,
                candidate.start,
                candidate.end,
                round(score, 6),
                candidate.match_start,
            )
            for candidate, score in zip(candidates, scores, strict=True)
            if candidate.kind != MODEL_KIND or score >= self.threshold
        ]


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = 0.99,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    seed: int = DEFAULT_SEED,
) -> SecretModel:
    """Fit a model on ``findings``: ``before``, ``value``, ``after`` and ``label`` (1 for secrets).

    Training data is limited to ``max_training_rows`` findings and ``max_training_bytes``. The
    remaining findings are used to calibrate the scores (Platt, 1999), and the threshold is lowered
    from 0.5 as far as needed to reach ``min_recall`` on them.

    Null text columns are treated as empty, and null labels are ignored. Findings are deduplicated
    and labelled as secrets if any duplicate is. If the calibration set has no secrets, the model
    predicts none.
    """
    text_cols = [F.coalesce(name, F.lit("")).alias(name) for name in _TEXT_COLUMNS]
    label = F.max((F.col("label").cast("int") > 0).cast("int")).alias("label")
    with workspace(findings.sparkSession):
        deduped_df = findings.dropna(subset="label").groupBy(text_cols).agg(label)
        deduped_df = materialize(
            deduped_df.withColumn("ticket", seeded_hash(seed, *_TEXT_COLUMNS))
        )
        in_train_split = F.pmod("ticket", _HOLDOUT_ONE_IN) > 0
        sample_df = materialize(
            deduped_df.where(in_train_split).orderBy("ticket").limit(max_training_rows)
        )
        train_table = collect_within_budget(
            sample_df, F.octet_length(F.concat(*_TEXT_COLUMNS)), max_training_bytes
        )
        network = _train(train_table, seed)

        max_train_hash = F.lit(pc.max(train_table["ticket"]).as_py())
        calibration_df = deduped_df.where(
            ~in_train_split | (F.col("ticket") > max_train_hash)
        )
        return SecretModel(
            network, *calibrate(*_logit_histogram(network, calibration_df), min_recall)
        )


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add an ordered ``secrets`` array (``kind``, ``start``, ``end``, ``score``, ``match_start``).

    ``start`` is the offset of the value and ``match_start`` is the offset of the full match, which
    for an assignment begins at the variable name.

    The model scores every candidate in the full text. Matches of the fixed rules (``assign``,
    ``access``, ``hex``) are always reported; other candidates are reported as kind ``model`` if
    they reach the threshold. Null and empty texts get an empty array, duplicate rows get identical
    results, and empty input returns no rows. An existing ``secrets`` column is replaced, and other
    columns pass through.
    """
    return docs.withColumn("secrets", _search_texts(model.secrets, _SECRETS_SCHEMA))


def redact(text: Column | str, secrets: Column | str, mask: str = "[SECRET]") -> Column:
    """Replace each secret in the text with ``mask``, merging overlapping spans."""

    def redact_text(raw_text: str | None, spans: list[dict] | None) -> str | None:
        if raw_text is None:
            return None
        segments, cursor = [], 0
        for span in spans or []:
            if span["start"] >= cursor:
                segments.append(raw_text[cursor : span["start"]])
            cursor = max(cursor, span["end"])
        return mask.join([*segments, raw_text[cursor:]])

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return F.arrow_udf(redact_batch, "string")(text, secrets)


def build_weakly_labelled_findings(
    docs: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build weakly labelled training data for a corpus with no manual labels.

    Rule matches in ``docs`` are labelled as secrets, and numbers and host names as non-secrets.
    Synthetic findings add the formats that the rules don't cover.
    """
    candidates_df = docs.select(
        F.inline_outer(_search_texts(find_candidates, _CANDIDATES_SCHEMA))
    )
    label = F.when(F.col("kind") != MODEL_KIND, 1).when(
        F.col("value").rlike(_NON_SECRET_PATTERN), 0
    )
    synthetic_df = create_inline_table(
        docs.sparkSession,
        generate_synthetic_findings(N_SYNTHETIC_FINDINGS, seed),
        "before string, value string, after string, label int",
    )
    return (
        candidates_df.select(*_TEXT_COLUMNS, label.alias("label"))
        .dropna()
        .unionByName(synthetic_df)
    )


def calibrate(
    logits: np.ndarray, positives: np.ndarray, negatives: np.ndarray, min_recall: float
) -> tuple[float, float, float]:
    """Fit Platt scaling and return the slope, intercept and decision threshold.

    ``logits`` must be ascending. ``positives`` and ``negatives`` are the class counts per logit.
    """
    if not positives.sum():
        return 1.0, 0.0, np.inf
    counts = positives + negatives
    smoothed_targets = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
        negatives.sum() + 2
    )
    design = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ coefficients)
        hessian = (design.T * counts * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design.T @ (smoothed_targets - counts * probs)
        )
    slope = max(float(coefficients[0]), 1e-3)
    intercept = float(coefficients[1])

    true_positives = np.cumsum(positives[::-1])[::-1]
    logit_threshold = logits[true_positives >= min_recall * positives.sum()][-1]
    return (
        slope,
        intercept,
        min(0.5, float(sigmoid(slope * logit_threshold + intercept))),
    )


def _search_texts(search_fn: Callable[[str], list[tuple]], result_ddl: str) -> Column:
    """Apply ``search_fn`` to each ``text`` that passes the prefilter; others get an empty array."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def search_batch(column: pa.Array) -> pa.Array:
        texts = column.cast(pa.large_binary())
        prefilter_mask = pc.match_substring_regex(
            texts, CANDIDATE_PREFILTER
        ).to_pylist()
        results = [
            search_fn(text.as_py().decode(errors="replace")) if passes_prefilter else []
            for text, passes_prefilter in zip(texts, prefilter_mask, strict=True)
        ]
        return pa.array(results, arrow_type)

    return F.arrow_udf(search_batch, result_type)("text")


def _encode(findings: Sequence[Sequence[str]]) -> PackedSequences:
    segments = [segment for finding in findings for segment in finding]
    lengths = np.array([len(segment) for segment in segments], np.int64)
    segment_index, char_offset = expand_runs(lengths)
    segment_type = segment_index % len(_TEXT_COLUMNS)
    code_points = np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)
    char_ids = np.minimum(code_points, _VOCAB_SIZE - 1)
    distance = np.where(
        segment_type == 0, lengths[segment_index] - char_offset, char_offset + 1
    )
    features = (
        char_ids,
        _CHARACTER_CLASSES[char_ids],
        np.searchsorted(_DISTANCES, distance),
    )
    tokens = np.empty((len(code_points), len(features)), np.int16)
    for column, feature in enumerate(features):
        tokens[:, column] = (
            1 + (column * len(_TEXT_COLUMNS) + segment_type) * _VOCAB_SIZE + feature
        )
    return PackedSequences(tokens, lengths_to_offsets(lengths)[:: len(_TEXT_COLUMNS)])


def _train(sample: pa.Table, seed: int) -> ConvNet:
    rng = np.random.default_rng(seed)
    sequences = _encode(
        list(zip(*(sample[name].to_pylist() for name in _TEXT_COLUMNS), strict=True))
    )
    n_embeddings = 1 + sequences.tokens.shape[1] * len(_TEXT_COLUMNS) * _VOCAB_SIZE
    embeddings = rng.normal(0, 0.3, (n_embeddings, _EMBEDDING_DIM))
    network = ConvNet(embeddings, _FILTER_WIDTHS, _FILTERS_PER_WIDTH, rng)
    network.train(sequences, sample["label"].to_numpy(), _TRAINING_STEPS, rng)
    return network


def _logit_histogram(network: ConvNet, findings: DataFrame) -> list[np.ndarray]:
    """Return ascending logit bins (clipped and floored) with their secret and non-secret counts."""

    def compute_binned_logits(
        before: pa.Array, value: pa.Array, after: pa.Array
    ) -> pa.Array:
        rows = zip(
            before.to_pylist(), value.to_pylist(), after.to_pylist(), strict=True
        )
        logits = [
            network.logits(_encode(batch))
            for batch in batched(rows, _SCORING_BATCH_SIZE)
        ]
        clipped = np.clip(np.concatenate(logits), -_LOGIT_LIMIT, _LOGIT_LIMIT)
        return pa.array(np.floor(clipped / _LOGIT_STEP) * _LOGIT_STEP)

    scored_df = findings.select(
        F.arrow_udf(compute_binned_logits, "double")(*_TEXT_COLUMNS).alias("logit"),
        "label",
    )
    counts_df = scored_df.groupBy("logit").agg(
        F.sum("label"), F.sum(1 - F.col("label"))
    )
    return [
        column.to_numpy() for column in counts_df.toArrow().sort_by("logit").columns
    ]
