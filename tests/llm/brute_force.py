"""Brute-force Python reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def word_ngrams(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def contamination(
    texts: Sequence[str | None],
    items: Iterable[tuple[int | None, str | None]],
    width: int,
) -> list[tuple[int, int, list[int]]]:
    """Return each text's word count, contaminated word count and matched benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := plain_words(text):
            for ngram in word_ngrams(words, min(width, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for words in map(plain_words, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start, ngram in enumerate(word_ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (len(words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return results


def remove_repeated_ngrams(texts: Sequence[str | None], width: int) -> list[list[str]]:
    """Return each text's words, excluding those in any n-gram that repeats in the corpus."""
    tokenized = [spaced_words(text) for text in texts]
    counts = Counter(
        ngram for words in tokenized for ngram in word_ngrams(words, width)
    )
    results = []
    for words in tokenized:
        starts = [
            start
            for start, ngram in enumerate(word_ngrams(words, width))
            if counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        results.append(
            [word for position, word in enumerate(words) if position not in removed]
        )
    return results


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = spaced_words(lower_ascii(text))
    return set(word_ngrams(words, min(width, len(words)))) if words else set()


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def near_duplicate_components(
    texts: Mapping[int, str | None], width: int
) -> dict[int, int]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}

    def is_near_duplicate(first: set, second: set) -> bool:
        if not first or 100 * min(len(first), len(second)) < 80 * max(
            len(first), len(second)
        ):
            return False
        n_shared = len(first & second)
        return 100 * n_shared >= 80 * (len(first) + len(second) - n_shared)

    return components(
        shingle_sets,
        (
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_near_duplicate(shingle_sets[a], shingle_sets[b])
        ),
    )


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, left in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, right in enumerate(second, start=1):
            row.append(
                min(prev_row[j] + 1, row[j - 1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]


def find_secrets_by_rules(
    text: str | None, whole: bool = False
) -> list[tuple[str, int, int]]:
    keyword_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
