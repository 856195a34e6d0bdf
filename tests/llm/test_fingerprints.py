"""Tests for edit-distance fingerprints and exact verification. Texts and edits are synthetic."""

from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartloom.llm import banding, edit_distance, landmarks
from cartloom.llm.edit_distance import within_edit_distance
from cartloom.llm.fingerprints import (
    EditEmbedding,
    find_edited_copies,
    fingerprint_similarity,
)
from cartloom.llm.frames import map_groups
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    replace_random_words,
)


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, characters = random.Random(seed), list(text)
    for _ in range(n_edits):
        position = rng.randrange(len(characters))
        characters[position : position + rng.randint(0, 1)] = rng.choice(["", "ß"])
    return "".join(characters)


def mean_fingerprint_similarity(left_texts: list[str], right_texts: list[str]) -> float:
    fingerprints = [
        EditEmbedding().embed([text.encode() for text in texts])
        for texts in (left_texts, right_texts)
    ]
    return np.mean(fingerprints[0] == fingerprints[1])


@settings(max_examples=1000)
@given(
    st.lists(
        st.tuples(*[st.text("abc", max_size=size) for size in (15, 3, 3)]), max_size=5
    )
)
def test_within_edit_distance_matches_brute_force(segments):
    first, second = (
        "".join(parts[side] + parts[0] for parts in segments) for side in (1, 2)
    )
    distance = brute_force.edit_distance(first, second)
    for limit in range(distance + 2):
        assert within_edit_distance(first, second, limit) == (distance <= limit)


def test_within_edit_distance_is_exact_when_band_shifts():
    for seed in range(40):
        first = random_text(40, seed)
        second = apply_random_edits(
            first[seed % 3 * 9 :], 2 * seed, seed
        ) + random_text(seed % 4, seed)
        distance = brute_force.edit_distance(first, second)
        for limit in range(distance + 3):
            assert within_edit_distance(first, second, limit) == (distance <= limit)


@pytest.mark.parametrize("length", [1_000, 5_000, 40_000])
def test_max_edit_ratio_is_independent_of_text_length(length):
    text = random_text(length, 1)[:length]
    for n_edits in (length // 40, length // 10, length // 10 + 1):
        # The original text has no "#", so each substitution costs exactly one edit.
        positions = set(random.Random(1).sample(range(length), n_edits))
        edited_text = "".join(
            "#" if position in positions else char for position, char in enumerate(text)
        )
        assert EditEmbedding().confirm(text, edited_text) == (n_edits <= length // 10)


def test_similarity_decreases_with_edits_and_is_robust_to_shifts():
    texts = [random_text(500, seed) for seed in range(40)]
    similarities = [
        mean_fingerprint_similarity(
            texts, [apply_random_edits(t, n, len(t)) for t in texts]
        )
        for n in (0, 2, 10, 60)
    ]
    assert similarities[0] == 1 and similarities[1] > 0.9
    assert similarities == sorted(similarities, reverse=True)
    assert mean_fingerprint_similarity(texts, [f">{text}" for text in texts]) > 0.9
    assert mean_fingerprint_similarity(texts, texts[1:] + texts[:1]) < 0.15


def test_fingerprint_weights_start_and_end_of_long_text_equally():
    prefix = random_text(20_000, 1)
    assert (
        0.5
        < mean_fingerprint_similarity(
            [prefix + random_text(10_000, 2)], [prefix + random_text(10_000, 3)]
        )
        < 0.85
    )


def test_fingerprint_depends_only_on_text(spark):
    embedding = EditEmbedding()
    texts = [*EDGE_CASE_TEXTS, "\x00", "\x00\x00", random_text(300, 1)]
    fingerprint_col = embedding.fingerprint("text")
    docs_df = make_documents(spark, enumerate(texts))
    rows = docs_df.select(
        "text",
        fingerprint_col,
        fingerprint_similarity(fingerprint_col, embedding.fingerprint(F.lit(""))),
    ).collect()
    for text, fingerprint, similarity_to_empty in rows:
        assert fingerprint == embedding.embed([(text or "").encode()]).tobytes()
        assert similarity_to_empty < 0.2 if text else similarity_to_empty == 1


def test_groups_edited_copies_and_rejects_false_positives(spark):
    base = random_text(400, 1)
    other = random_text(400, 2)
    rows = [(n, apply_random_edits(base, n % 4, n)) for n in range(60)] + [
        (3, apply_random_edits(base, 3, 3))
    ]
    rows += [
        (100, other),
        (101, other + random_text(30, 3)),
        (102, None),
        (103, ""),
        (None, other),
    ]
    rows += [(104, random_text(60, 4) + other)]
    actual = find_edited_copies(make_documents(spark, rows)).collect()
    assert len(actual) == len(rows)
    other_components = {100: 100, None: 100, 101: 100, 102: 102, 103: 102, 104: 104}
    assert (
        dict(row[:2] for row in actual)
        == dict.fromkeys(range(60), 0) | other_components
    )
    assert find_edited_copies(make_documents(spark, [])).collect() == []


def test_finds_copies_up_to_max_edit_ratio(spark):
    scenarios = [
        (30, lambda text, seed: apply_random_edits(text, len(text) // 10, seed)),
        (500, lambda text, seed: apply_random_edits(text, len(text) // 8, seed)),
        (500, lambda text, seed: replace_random_words(text, 32, seed)),
        (3000, lambda text, seed: replace_random_words(text, 170, seed)),
        (1000, lambda text, seed: text[len(text) // 20 :] + "#" * (len(text) // 20)),
    ]
    pairs = {}
    for pair_id in range(20 * len(scenarios)):
        n_words, edit = scenarios[pair_id // 20]
        text = random_text(n_words, pair_id)
        pairs[pair_id] = text, edit(text, pair_id)
    rows = [
        (2 * pair_id + side, pair[side])
        for pair_id, pair in pairs.items()
        for side in (0, 1)
    ]
    components = dict(
        row[:2] for row in find_edited_copies(make_documents(spark, rows)).collect()
    )
    assert all(
        component // 2 == doc_id // 2 for doc_id, component in components.items()
    )
    true_pairs = {
        pair_id for pair_id, pair in pairs.items() if EditEmbedding().confirm(*pair)
    }
    detected_pairs = {
        pair_id for pair_id in pairs if components[2 * pair_id + 1] == 2 * pair_id
    }
    assert detected_pairs <= true_pairs
    for scenario_id in range(len(scenarios)):
        scenario_pairs = {
            pair_id for pair_id in true_pairs if pair_id // 20 == scenario_id
        }
        assert len(scenario_pairs) >= 15 and len(
            scenario_pairs & detected_pairs
        ) >= 0.9 * len(scenario_pairs)


def test_transitive_grouping_matches_all_pairs_comparison(spark):
    texts = [random_text(150, 1), "ab" * 450, random_text(150, 2)]
    for seed in range(45):
        texts.append(apply_random_edits(texts[-3], 120 if seed % 10 == 9 else 60, seed))
    random.Random(0).shuffle(texts)
    expected = list(range(len(texts)))
    for first, second in combinations(range(len(texts)), 2):
        if EditEmbedding().confirm(texts[first], texts[second]):
            low, high = sorted((expected[first], expected[second]))
            expected = [
                low if component == high else component for component in expected
            ]
    actual = find_edited_copies(make_documents(spark, enumerate(texts))).collect()
    assert [row.component_id for row in sorted(actual)] == expected


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_each_pass_shuffles_only_a_subset_of_texts(spark, monkeypatch, broadcast_keys):
    rows = [
        (n, apply_random_edits(random_text(200, n // 2), n % 2 * 3, n))
        for n in range(120)
    ]
    shuffle_sizes = []

    def spy_map_groups(df, *args):
        if "text" in df.columns:
            shuffle_sizes.append(df.agg(F.sum(F.length("text"))).first()[0] or 0)
        return map_groups(df, *args)

    monkeypatch.setattr(banding, "map_groups", spy_map_groups)
    monkeypatch.setitem(vars(banding), "_LEAST_PASS_BYTES", 1)
    monkeypatch.setitem(vars(banding), "_MAX_BROADCAST_KEYS", broadcast_keys)
    actual = find_edited_copies(make_documents(spark, rows + rows[:5])).collect()
    assert dict(row[:2] for row in actual) == {n: n - n % 2 for n in range(120)}
    assert max(shuffle_sizes) < sum(len(text) for _, text in rows) / 2


@pytest.mark.parametrize("length", [0, 63, 64, 150])
def test_batched_edit_distance_matches_brute_force(monkeypatch, length):
    monkeypatch.setattr(edit_distance, "_worth_batching", len)
    base = random_text(40, 1)[:length]
    texts = [base, base[40:], base + "\x00", "漢" * 70 + base, random_text(20, 2), ""]
    texts += [
        apply_random_edits(base + "ab" * seed, seed, seed) for seed in range(1, 20, 3)
    ]
    pairs = np.array(list(combinations(range(len(texts)), 2)))
    distances = np.array(
        [brute_force.edit_distance(texts[a], texts[b]) for a, b in pairs]
    )
    for limits in (distances, np.maximum(distances - 1, 0), distances // 2):
        assert (
            edit_distance.flag_distant_pairs(texts, pairs, limits)
            == (distances > limits)
        ).all()


def test_rejects_false_positives_without_verifying_each_pair_individually(spark):
    confirm_calls = spark.sparkContext.accumulator(0)

    class CountingEmbedding(EditEmbedding):
        def confirm(self, first, second):
            confirm_calls.add(1)
            return super().confirm(first, second)

    texts = [
        random_text(60, seed)[:200] + random_text(200, -1000)[:800]
        for seed in range(100)
    ]
    texts += [apply_random_edits(text, 5, 1) for text in texts[:10]]
    actual = find_edited_copies(
        make_documents(spark, enumerate(texts)), CountingEmbedding()
    ).collect()
    assert dict(row[:2] for row in actual) == {n: n % 100 for n in range(110)}
    assert confirm_calls.value < len(texts) ** 2 / 4


def test_bucket_collisions_below_min_agreement_are_not_shuffled(spark, monkeypatch):
    copies = [random_text(300, 1), random_text(300, 1) + "!"]
    false_positives = [
        random_text(60, seed)[:200] + random_text(200, -1000)[:800]
        for seed in range(20)
    ]
    shuffled_texts = set()

    def spy_map_groups(df, *args):
        if "text" in df.columns:
            shuffled_texts.update(row.text for row in df.select("text").collect())
        return map_groups(df, *args)

    monkeypatch.setattr(banding, "map_groups", spy_map_groups)
    strict_landmarks = landmarks.Landmarks(min_agreement=0.9)
    result_df = find_edited_copies(
        make_documents(spark, enumerate(copies + false_positives)),
        landmarks=strict_landmarks,
    )
    assert [row.component_id for row in sorted(result_df.collect())] == [
        0,
        0,
        *range(2, 22),
    ]
    assert shuffled_texts == set(copies)


def test_texts_of_similar_length_reuse_cached_band_plan():
    text = random_text(400, 1)
    signature = landmarks.Landmarks().signature
    landmarks._band_plan.cache_clear()
    signatures = b"".join(signature(text[:length]).tobytes() for length in range(1024))
    assert zlib.crc32(signatures) == 3790880676
    assert landmarks._band_plan.cache_info().misses <= 80
