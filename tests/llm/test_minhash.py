"""Test MinHash groups and connected components against all-pairs comparison and union-find."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cartloom.llm import stars
from cartloom.llm.arrays import binary_as_rows
from cartloom.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from cartloom.operators.frames import create_inline_table
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    random_text,
    replace_random_words,
)


def test_star_forest_matches_union_find_on_chain_hub_and_random_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(stars, "EDGES_PER_TASK", 200)
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(200, 400))]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    edges_df = create_inline_table(
        spark, [*edges, *edges[:5], (7000, 7000), (None, 3)], "x bigint, y bigint"
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert dict(stars.build_star_forest(edges_df).collect()) == {
        n: root for n, root in expected.items() if n != root
    }
    assert stars.build_star_forest(edges_df.limit(0)).collect() == []


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = MinHash(shingle_words=2)
    base = random_text(400, seed=1)
    texts = [
        replace_random_words(base, n_changes, seed=2) for n_changes in (0, 10, 40, 150)
    ]
    sketches = minhash.sketch_block([text.encode() for text in texts])
    signatures = binary_as_rows(sketches.field("signature"), minhash.sample_type)
    shingle_sets = [brute_force.shingles(text, 2) for text in texts]
    similarities = [
        len(shingle_sets[0] & other) / len(shingle_sets[0] | other)
        for other in shingle_sets
    ]
    assert np.mean(signatures == signatures[0], axis=1) == pytest.approx(
        similarities, abs=0.1
    )


@pytest.mark.parametrize("width, block_bytes", [(2, 20_000), (5, 1 << 20)])
def test_near_duplicate_groups_match_all_pairs_comparison(spark, width, block_bytes):
    base = random_text(100, seed=3)
    edit_chain = [random_text(150, seed=4)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 3, seed=step))
    borderline_texts = [
        replace_random_words(base, 1 + n % 7, seed=n) for n in range(300)
    ]
    unique_words = [f"w{n}" for n in range(9 + width)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *borderline_texts,
        *edit_chain,
        *[random_text(50, seed=5)] * 40,
        *(
            " ".join(unique_words[:-n_dropped] if n_dropped else unique_words)
            for n_dropped in (0, 2)
        ),
        *("X", "Ä", "ä", "one two", "ONE\ttwo", "one two one"),
        *(random_text(30_000, seed=6) + suffix for suffix in ("", " more")),
    ]
    texts_by_id = dict(
        zip(random.Random(1).sample(range(-500, 500), len(texts)), texts)
    )
    result_df = find_near_duplicates(
        make_documents(spark, texts_by_id.items()), MinHash(width), block_bytes
    )

    expected = brute_force.near_duplicate_components(texts_by_id, width)
    assert sorted(result_df.collect()) == [
        (
            doc_id,
            len(brute_force.shingles(text, width)),
            expected[doc_id],
            expected[doc_id] == doc_id,
        )
        for doc_id, text in sorted(texts_by_id.items())
    ]


def test_deduplication_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    text = random_text(200, seed=1)
    other = random_text(200, seed=2)
    rows = [
        (5, text),
        (5, text),
        (6, f"{text} end"),
        (None, text),
        (None, other),
        (7, None),
        (8, ""),
    ]
    docs_df = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    deduped_rows = deduped_df.orderBy("doc_id").collect()
    assert [row[:2] for row in deduped_rows] == [
        (None, other),
        (5, text),
        (7, None),
        (8, ""),
    ]
    assert_columns_preserved(deduped_rows)
    assert find_near_duplicates(docs_df.limit(0)).collect() == []
