"""Find candidate credentials using fixed rules, plus high-recall patterns for the model to score."""

from __future__ import annotations

import re
from typing import NamedTuple

CONTEXT_CHARACTERS = 24
MODEL_KIND = "model"

# Rule name -> (pattern, minimum secret length). The last capture group is the secret.
RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
KINDS = [*RULES, MODEL_KIND]

# Matches every text that contains a candidate, but rejects most prose.
CANDIDATE_PREFILTER = r"[0-9:=]|[a-z][A-Z]|AKIA|[a-f]{24}"

_TOKEN = re.compile(r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{8,}[A-Za-z0-9+/_-]={0,2}")
_DIGIT_OR_CAMEL_CASE = re.compile(r"[0-9]|[a-z][A-Z]")
_ASSIGNED_VALUE = re.compile(r"""[:=] *+["']?([^\s"'@:=,;]{6,})""")


class Candidate(NamedTuple):
    """A text span with its surrounding context. ``kind`` is the matching rule or ``MODEL_KIND``.

    The full match runs from ``match_start`` to ``end``. For an assignment, it includes the
    variable name.
    """

    kind: str
    start: int
    end: int
    before: str
    value: str
    after: str
    match_start: int


def find_candidates(text: str) -> list[Candidate]:
    """Return rule matches and model candidates, sorted by start offset and then by ``KINDS`` order.

    Each rule matches left to right and never overlaps its own matches. Model candidates overlap no
    other candidate. They are values after ``:`` or ``=``, and long tokens that contain a digit or
    use camel case.
    """
    spans = [
        (kind, *match.span(pattern.groups), match.start())
        for kind, (pattern, min_length) in RULES.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    covered = bytearray(len(text))
    for _, start, end, _ in spans:
        covered[start:end] = b"\1" * (end - start)

    model_spans = [match.span(1) for match in _ASSIGNED_VALUE.finditer(text)]
    model_spans += [
        match.span()
        for match in _TOKEN.finditer(text)
        if _DIGIT_OR_CAMEL_CASE.search(match[0])
    ]
    for start, end in sorted(model_spans, key=lambda span: (span[0] - span[1], span)):
        if covered.find(1, start, end) < 0:
            covered[start:end] = b"\1" * (end - start)
            spans.append((MODEL_KIND, start, end, start))

    spans.sort(key=lambda span: (span[1], KINDS.index(span[0])))
    return [
        Candidate(
            kind,
            start,
            end,
            text[max(start - CONTEXT_CHARACTERS, 0) : start],
            text[start:end],
            text[end : end + CONTEXT_CHARACTERS],
            match_start,
        )
        for kind, start, end, match_start in spans
    ]
