"""Format conversations with any chat template and locate each turn in the output.

A template is an opaque function from a list of turns to a string. Rendering turns incrementally
shows which characters each turn adds, and detects templates that rewrite earlier output.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from cartloom.operators.frames import group_key
from cartloom.operators.ranking import with_row_number
from cartloom.sources.scratch import materialize

TURNS_PER_CHUNK = 256
# Chunks after the first are rendered with this many preceding turns, whose output is then dropped.
_CONTEXT_TURNS = 2

_RENDERING_SCHEMA = (
    "text string, spans array<struct<role: string, start: bigint, end: bigint, "
    "text_start: bigint, text_end: bigint>>, rewrites_history boolean"
)
_CHATML_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)")


class Turn(NamedTuple):
    """One message of a conversation."""

    role: str
    text: str


class TurnSpan(NamedTuple):
    """Character offsets of a turn and of its message text in the formatted output."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    """Formatted turns with their spans."""

    text: str
    spans: list[TurnSpan]
    rewrites_history: bool


Template = Callable[[Sequence[Turn]], str]


def chatml(turns: Sequence[Turn]) -> str:
    """Render turns with the ChatML template."""
    return "".join([f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns])


def escape_controls(turn: Turn) -> Turn:
    """Escape every ``<|`` with a backslash to prevent control token injection."""
    role, text = (part.replace("\\", "\\\\").replace("<|", "<\\|") for part in turn)
    return Turn(role.replace("\n", "\\n"), text)


def unescape(escaped: str) -> str:
    """Restore a role or text escaped by :func:`escape_controls`."""
    return _ESCAPED.sub(lambda match: "\n" if match[1] == "n" else match[1], escaped)


def parse_chatml(formatted: str) -> list[Turn]:
    """Parse escaped ChatML back into the original turns."""
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _CHATML_TURN.findall(formatted)
    ]


def format_conversations(
    turns: DataFrame,
    template: Template = chatml,
    escape: Callable[[Turn], Turn] = escape_controls,
    loss_roles: Collection[str] = ("assistant",),
    piece_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    The result has ``conv_id``, ``piece``, ``n_pieces``, the formatted ``text``, the turn ``spans``,
    the ``loss_spans`` covering the texts of ``loss_roles``, and ``rewrites_history``. Conversations
    longer than ``piece_turns`` turns are split into chunks, indexed from 0 by ``piece``, unless the
    template reorders their turns. Concatenating the chunks gives the full rendered conversation.

    :func:`chatml` formats turns independently, so its chunks are distributed across tasks. Other
    templates may depend on all turns, so each conversation is rendered in a single task, in time
    quadratic in the number of turns.

    Turns are ordered by ``turn``, nulls last, then by role and text. Duplicate rows are kept.
    Null roles and texts become empty strings, and rows with a null ``conv_id`` form one
    conversation. Texts are never truncated, empty input yields no rows, and other columns are
    ignored.
    """
    if piece_turns < _CONTEXT_TURNS:
        raise ValueError(f"a piece needs at least {_CONTEXT_TURNS} turns")
    render_fn = _render_by_chunk if template is chatml else _render_by_conversation
    rendered = render_fn(_build_turn_entries(turns), template, escape, piece_turns)
    loss_spans = F.transform(
        F.filter("spans", lambda span: span.role.isin(*loss_roles)),
        lambda span: F.struct(
            span.text_start.alias("start"), span.text_end.alias("end")
        ),
    )
    flattened = rendered.select(
        "conversation.conv_id", "piece", "n_pieces", "rendering.*"
    )
    return flattened.withColumn("loss_spans", loss_spans)


def render(template: Template, turns: Sequence[Turn], n_context: int = 0) -> Rendering:
    """Render ``turns`` with ``template``, dropping the output of the first ``n_context`` turns.

    A turn's span is the output it appends to that of the preceding turns. If any turn rewrites
    earlier output, the texts are located in the final rendering and used as span boundaries.
    A text that the template omits has an empty span.
    """
    full_text = template(turns)
    sentinel = "\ue000"
    while sentinel in full_text:
        sentinel += "\ue001"

    previous = template(turns[:n_context]) if n_context else ""
    base_offset, boundaries = len(previous), []
    for index in range(n_context, len(turns)):
        prefix = turns[: index + 1]
        current = template(prefix)
        if not current.startswith(previous):
            break
        text_span = _locate_turn_text(template, prefix, index, current, sentinel) or (
            len(current),
            len(current),
        )
        boundaries.append((len(previous), len(current), *text_span))
        previous = current

    rewrites_history = n_context + len(boundaries) < len(turns)
    if rewrites_history:
        boundaries = _find_turn_boundaries(template, turns, full_text, sentinel)[
            n_context:
        ]
        base_offset = boundaries[0][0]
    spans = [
        TurnSpan(turn.role, *(offset - base_offset for offset in offsets))
        for turn, offsets in zip(turns[n_context:], boundaries, strict=True)
    ]
    return Rendering(full_text[base_offset:], spans, rewrites_history)


def _locate_turn_text(
    template: Template, turns: Sequence[Turn], index: int, rendered: str, sentinel: str
) -> tuple[int, int] | None:
    """Locate a turn's text by substituting ``sentinel`` and matching the surrounding output."""
    substituted = [
        *turns[:index],
        Turn(turns[index].role, sentinel),
        *turns[index + 1 :],
    ]
    head, found, tail = template(substituted).partition(sentinel)
    start, end = len(head), len(rendered) - len(tail)
    is_match = (
        found and start <= end and rendered.startswith(head) and rendered.endswith(tail)
    )
    return (start, end) if is_match else None


def _find_turn_boundaries(
    template: Template, turns: Sequence[Turn], full_text: str, sentinel: str
) -> list[tuple[int, int, int, int]]:
    boundaries, start = [], 0
    for index in range(len(turns)):
        text_start, text_end = _locate_turn_text(
            template, turns, index, full_text, sentinel
        ) or (start, start)
        end = text_end if index + 1 < len(turns) else len(full_text)
        boundaries.append((start, end, text_start, text_end))
        start = end
    return boundaries


def _split_rendering(rendering: Rendering, piece_turns: int) -> list[Rendering]:
    """Split into chunks with relative offsets, unless any text lies outside its turn's span."""
    if not all(
        span.start <= span.text_start <= span.text_end <= span.end
        for span in rendering.spans
    ):
        return [rendering]
    chunks = []
    for spans in batched(rendering.spans, piece_turns):
        base_offset = spans[0].start
        relative_spans = [
            TurnSpan(role, *(offset - base_offset for offset in offsets))
            for role, *offsets in spans
        ]
        chunks.append(
            Rendering(
                rendering.text[base_offset : spans[-1].end],
                relative_spans,
                rendering.rewrites_history,
            )
        )
    return chunks


def _render_by_conversation(
    rows: DataFrame,
    template: Template,
    escape: Callable[[Turn], Turn],
    piece_turns: int,
) -> DataFrame:
    """Render each conversation in full, then split it into one ``rendering`` per chunk."""
    result_type = ArrayType(StructType.fromDDL(_RENDERING_SCHEMA))
    arrow_type = to_arrow_type(result_type)

    def render_conversations(conversations: pa.Array) -> pa.Array:
        renderings = []
        for turns in conversations:
            escaped = [
                escape(Turn(turn["role"], turn["text"])) for turn in turns.as_py()
            ]
            renderings.append(_split_rendering(render(template, escaped), piece_turns))
        return pa.array(renderings, arrow_type)

    grouped = rows.groupBy("conversation").agg(
        F.sort_array(F.collect_list("entry")).alias("turns")
    )
    chunked = grouped.withColumn(
        "pieces", F.arrow_udf(render_conversations, result_type)("turns")
    )
    return chunked.select(
        "conversation",
        F.size("pieces").cast("bigint").alias("n_pieces"),
        F.posexplode_outer("pieces").alias("piece", "rendering"),
    ).withColumn("piece", F.col("piece").cast("bigint"))


def _render_by_chunk(
    rows: DataFrame,
    template: Template,
    escape: Callable[[Turn], Turn],
    piece_turns: int,
) -> DataFrame:
    """Compute each chunk's ``rendering`` independently, from its own turns and their context."""
    result_type = StructType.fromDDL(_RENDERING_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    def render_chunks(chunks: pa.Array, chunk_indices: pa.Array) -> pa.Array:
        renderings = []
        for chunk, chunk_index in zip(chunks, chunk_indices.to_pylist(), strict=True):
            escaped = [
                escape(Turn(turn["role"], turn["text"])) for turn in chunk.as_py()
            ]
            renderings.append(
                render(template, escaped, _CONTEXT_TURNS if chunk_index else 0)
            )
        return pa.array(renderings, arrow_type)

    rendering = F.arrow_udf(render_chunks, result_type)("turns", "piece")
    return _chunk_turns(rows, piece_turns).withColumn("rendering", rendering)


def _build_turn_entries(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conversation`` grouping key and a sortable ``entry`` struct."""
    entry = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    return turns.select(
        group_key(["conv_id"]).alias("conversation"), entry.alias("entry")
    )


def _chunk_turns(rows: DataFrame, piece_turns: int) -> DataFrame:
    """Collect the sorted ``turns`` of each chunk, starting with its context turns."""
    turn_counts = rows.groupBy("conversation").count()
    long_conversations = materialize(
        turn_counts.where(F.col("count") > piece_turns).select("conversation")
    )
    sorted_turns = F.sort_array(F.collect_list("entry")).alias("turns")
    single_chunk = (
        rows.join(long_conversations, "conversation", "anti")
        .groupBy("conversation")
        .agg(sorted_turns)
    )

    # Duplicate rows are interchangeable; a unique tiebreaker lets range partitioning split them.
    numbered = rows.join(long_conversations, "conversation", "semi")
    numbered = materialize(
        numbered.withColumn("repeat", F.monotonically_increasing_id())
    )
    ranked = with_row_number(numbered, ["entry", "repeat"], ["conversation"])
    first_chunk, last_chunk = (
        F.floor((F.col("position") - 1 + n) / piece_turns) for n in (0, _CONTEXT_TURNS)
    )
    multi_chunk = (
        ranked.withColumn("n_pieces", F.ceil(F.col("total") / piece_turns))
        .withColumn("piece", F.explode(F.sequence(first_chunk, last_chunk)))
        .where("piece < n_pieces")
        .groupBy("conversation", "piece", "n_pieces")
        .agg(sorted_turns)
    )
    return single_chunk.withColumns(
        {"piece": F.lit(0), "n_pieces": F.lit(1)}
    ).unionByName(multi_chunk)
