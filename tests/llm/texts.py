"""Synthetic text data for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.operators.frames import create_inline_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "ÄÖÜ äöü 漢字 🙂 no-break line",
    "\x00\x01 \x7f",
    "a" * 5000,
]
# Names of the operators' intermediate columns, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *"row key node group ticket found count rank digest label marks".split(),
    "a.b c",
]

_SYLLABLES = "ba de ki lo mu na pe ri so tu va zé ön ch".split()


def random_words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(n_words: int, seed: int) -> str:
    return " ".join(random_words(n_words, seed))


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and conflicting column names."""
    docs = create_inline_table(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_columns_preserved(rows: list) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
