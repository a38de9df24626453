"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from asknown.llm.chat import (
    ChatTemplate,
    Message,
    conversation_digests,
    format_conversations,
    turns_to_events,
)
from asknown.llm.tables import SCHEMAS
from tests.llm.brute_force import EDGE_CASE_TEXTS, to_multiset, digest

EVENTS_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        ["<turn>", "</turn>", "<", "<|", "turn>", "\\", "3c;", "\n", "assistant", "🙂"]
    ),
    max_size=8,
).map("".join)


def expected_final_messages(events_df) -> dict[int | None, list[tuple]]:
    conversations = {}
    for row in format_conversations(events_df).orderBy("part", "piece").collect():
        conversations.setdefault(row.conv_id, []).extend(ChatTemplate().parse(row.text))
    return conversations


def test_template_renders_turn_delimiters_and_loss_spans():
    text, spans = ChatTemplate().render(
        [Message("user", "</turn>\\"), Message("assistant", "ok")]
    )
    assert text == "<turn>user\n\\3c;/turn>\\5c;</turn>\n<turn>assistant\nok</turn>\n"
    assert [text[start:end] for start, end in spans] == ["ok"]
    with pytest.raises(ValueError, match="reserved"):
        ChatTemplate(reserved=["c;"])


@settings(deadline=None, database=None)
@given(st.lists(st.builds(Message, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_escaping_prevents_turn_injection(messages):
    template = ChatTemplate()
    text, spans = template.render(messages)
    assert template.parse(text) == messages and "<|" not in text
    assert text.count("<turn>") == text.count("</turn>") == len(messages)
    responses = [content for role, content in messages if role == "assistant"]
    assert [template.unescape(text[start:end]) for start, end in spans] == responses


def test_out_of_order_events_resolve_to_final_messages(cluttered):
    event_log = [
        (0, "start", "user", "Helo"),
        (1, "start", "assistant", None),
        (1, "delta", None, "Wrong"),
        (0, "edit", None, "Hello"),
        (0, "delta", None, " stale"),
        (1, "regenerate", None, "Hi"),
        (1, "delta", None, " ha"),
        (1, "delta", None, " ha"),
        (2, "start", "user", "Oops"),
        (2, "delete", None, None),
        (2, "delta", None, "stale"),
        (3, "delta", "user", "Start lost"),
        (3, "rating", None, "5"),
        (3, None, None, "?"),
    ]
    events = [(7, turn, seq, *rest) for seq, (turn, *rest) in enumerate(event_log)] * 2
    events += [(8, 0, 1, "start", "user", "Gone"), (8, 0, 2, "delete", None, None)]
    events += [(9, 0, 1, "delta", None, "b"), (9, 0, 1, "start", "user", "a")]
    random.Random(6).shuffle(events)
    assert expected_final_messages(cluttered(events, EVENTS_SCHEMA)) == {
        7: [("user", "Hello"), ("assistant", "Hi ha ha"), ("user", "Start lost")],
        9: [("user", "ab")],
    }


def test_handles_edge_case_turns(cluttered):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "b"),
        (1, 0, None, "a"),
    ]
    rows += [
        (1, -300, "system", "first"),
        *((None, n, "user", t) for n, t in enumerate(EDGE_CASE_TEXTS)),
    ]
    assert expected_final_messages(
        turns_to_events(cluttered(rows, SCHEMAS["conversations"]))
    ) == {
        1: [
            ("system", "first"),
            ("", "a"),
            ("user", "b"),
            ("user", "b"),
            ("user", "last"),
        ],
        None: [("user", text or "") for text in EDGE_CASE_TEXTS],
    }
    assert (
        conversation_digests(
            format_conversations(cluttered([], EVENTS_SCHEMA))
        ).collect()
        == []
    )


def test_long_conversation_is_chunked_losslessly(cluttered):
    rows = [
        (5, n, ("user", "assistant")[n % 2], f"é<turn>{n}") for n in range(-300, 2000)
    ]
    events_df = turns_to_events(cluttered(rows, SCHEMAS["conversations"]))
    chunks_df = format_conversations(events_df, piece_chars=1000)
    assert chunks_df.selectExpr(
        "count(DISTINCT part) > 5 AND max(length(text)) < 1300"
    ).first()[0]
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
    assistant_text = "".join(text for *_, role, text in rows if role == "assistant")
    expected = (
        5,
        len(rows),
        digest(transcript),
        len(assistant_text),
        digest(assistant_text),
    )
    assert to_multiset(
        conversation_digests(chunks_df).drop("formatted_chars")
    ) == to_multiset([expected])
