"""Tests for chat formatting. All turns are synthetic."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartloom.llm.chat import (
    TURNS_PER_CHUNK,
    Turn,
    chatml,
    escape_controls,
    format_conversations,
    parse_chatml,
    render,
    unescape,
)
from cartloom.llm.queries import chat_round_trip
from cartloom.operators.frames import create_inline_table

SCHEMA = "conv_id bigint, turn int, role string, text string"
FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<",
    "|",
    "\\",
    "n",
    "\n",
    "assistant",
    "",
    "🙂",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
DIALOGUE = [
    Turn("user", "ok"),
    Turn("assistant", "<think>hm</think>ok"),
    Turn("user", " ok? "),
    Turn("assistant", "<think>so</think>yes"),
]


def get_span_texts(rendering) -> list[str]:
    return [rendering.text[span.text_start : span.text_end] for span in rendering.spans]


@given(st.lists(st.builds(Turn, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=5))
def test_chatml_round_trip_preserves_arbitrary_turns(turns):
    rendering = render(chatml, [escape_controls(turn) for turn in turns])
    assert not rendering.rewrites_history
    assert parse_chatml(rendering.text) == turns
    assert rendering.text.count("<|") == 2 * len(turns)
    assert [unescape(text) for text in get_span_texts(rendering)] == [
        turn.text for turn in turns
    ]
    for span, turn in zip(rendering.spans, turns, strict=True):
        assert parse_chatml(rendering.text[span.start : span.end]) == [turn]


def test_finds_spans_in_custom_template_that_trims_and_numbers_turns():
    def render_numbered(turns):
        return "<s>" + "".join(
            f"[{n} ok] {turn.text.strip()} ok;" for n, turn in enumerate(turns)
        )

    rendering = render(render_numbered, DIALOGUE)
    assert not rendering.rewrites_history
    assert get_span_texts(rendering) == [turn.text.strip() for turn in DIALOGUE]
    assert rendering.spans[0][1:] == (0, 16, 10, 12)


def test_history_rewriting_templates_are_detected_and_masked_correctly():
    def render_without_past_reasoning(turns):
        history = [
            Turn(role, text.rpartition("</think>")[2]) for role, text in turns[:-1]
        ]
        return chatml([*history, *turns[-1:]])

    rendering = render(render_without_past_reasoning, DIALOGUE)
    assert rendering.rewrites_history
    assert get_span_texts(rendering) == ["ok", "ok", " ok? ", "<think>so</think>yes"]
    assert render(lambda turns: chatml(turns) + "<eos>", DIALOGUE).rewrites_history
    assert get_span_texts(render(lambda turns: chatml(turns[-2:]), DIALOGUE))[:3] == [
        "",
        "",
        " ok? ",
    ]


def test_chunks_concatenate_to_full_conversation(spark):
    turns = [Turn(("user", "assistant")[n % 2], f"turn {n}") for n in range(24)]
    rows = [
        (length, n, *turns[n])
        for length in (6, 7, 23, 24)
        for n in reversed(range(length))
    ]
    formatted_df = format_conversations(
        create_inline_table(spark, rows, SCHEMA),
        lambda messages: "<s>" + chatml(messages),
        piece_turns=6,
    )
    chunks = formatted_df.orderBy("piece").collect()
    for length in (6, 7, 23, 24):
        conv_chunks = [chunk for chunk in chunks if chunk.conv_id == length]
        assert [chunk.piece for chunk in conv_chunks] == list(
            range(conv_chunks[0].n_pieces)
        )
        assert "".join(chunk.text for chunk in conv_chunks) == "<s>" + chatml(
            turns[:length]
        )
        loss_texts = [
            chunk.text[start:end]
            for chunk in conv_chunks
            for start, end in chunk.loss_spans
        ]
        assert loss_texts == [turn.text for turn in turns[1:length:2]]


@pytest.mark.parametrize(
    "template",
    [
        lambda turns: chatml(
            [*(Turn(r, t.split("</think>")[-1]) for r, t in turns[:-1]), turns[-1]]
        ),
        lambda turns: chatml(turns) + "<eos>",
        lambda turns: "".join(f"[{n}] {turn.text};" for n, turn in enumerate(turns)),
        lambda turns: chatml(turns[::-1]),
    ],
    ids=["forgetful", "terminated", "numbered", "reversed"],
)
def test_long_conversation_matches_unchunked_rendering_for_any_template(
    spark, template
):
    turns = [
        Turn(("user", "assistant")[n % 2], f"<think>{n}</think>say {n}")
        for n in range(300)
    ]
    turns_df = create_inline_table(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], SCHEMA
    )
    chunks = sorted(format_conversations(turns_df, template).collect())
    expected = render(template, turns)
    assert "".join(chunk.text for chunk in chunks) == template(turns)
    loss_texts = [
        chunk.text[start:end] for chunk in chunks for start, end in chunk.loss_spans
    ]
    assert loss_texts == get_span_texts(expected)[1::2]
    for index, chunk in enumerate(chunks):
        assert (chunk.piece, chunk.n_pieces) == (index, len(chunks))
        assert chunk.rewrites_history == expected.rewrites_history


def test_digests_of_edge_case_and_very_long_conversations(spark):
    conversations = {
        1: [
            (0, None, "a"),
            (0, "user", None),
            (1, "assistant", "b\\"),
            (None, "assistant", "<|"),
        ],
        2: [(0, "assistant", "same")] * (2 * TURNS_PER_CHUNK + 1),
        None: [(5, "assistant", "é" * 10**6), (6, "user", "")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    turns_df = create_inline_table(spark, rows, SCHEMA).withColumns(
        {"piece": F.lit(7), "entry": F.lit(7)}
    )
    reports = chat_round_trip(turns_df).collect()
    assert len(reports) == len(conversations)
    for report in reports:
        expected_turns = [
            (role or "", text or "") for _, role, text in conversations[report.conv_id]
        ]
        full_text = "".join(f"{role}\n{text}\n" for role, text in expected_turns)
        loss_text = "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert (report.n_turns, report.loss_chars) == (
            len(expected_turns),
            len(loss_text),
        )
        assert report.turns_sha256 == hashlib.sha256(full_text.encode()).hexdigest()
        assert report.loss_sha256 == hashlib.sha256(loss_text.encode()).hexdigest()
    assert chat_round_trip(turns_df.limit(0)).collect() == []
